"""Session settings and the shared work folder for jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC timestamps and runtime re-planning, with
# shuffle partitions merged or split toward 256 MB at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    Jobs that keep state or write intermediate tables put them here, never
    on a machine-local disk. The folder comes from ``spark.checkpoint.dir``
    (or an explicit ``SparkContext.setCheckpointDir``).
    """
    sc = _context(spark)
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and sc is not None:
        current = sc.getCheckpointDir()
        if current:
            folder = current.rsplit("/", 1)[0]
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write state need a shared folder"
        )
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/tagstream/{name}-{uuid.uuid4().hex[:12]}"
