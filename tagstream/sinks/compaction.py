"""Compaction of the small files that a job of ten-second batches leaves behind.

A store written by ``write_by_batch`` has a folder of small files for each batch,
one written by ``write_batch_blocks`` for each block of them, and a rerun of a batch adds its rows again. Compaction writes the newest rows of
every batch to a new folder of few large files and then points a catalog table to
it. Readers need nothing of this library: the table, and each such folder, is plain
Parquet with every batch once.

Pointing the table to the new folder is one step of the catalog. If a compaction
stops before it, readers keep the rows they had; if it stops after, they have the
new ones. Files are never changed or deleted, so running queries finish undisturbed.
Folders that the table no longer points to can be removed by their owner.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.sinks.writers import RUN, new_run_id

LARGE_FILE = "256m"


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder that a catalog table reads, or None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return detail["data_type"]


def newest_batches(rows: DataFrame) -> DataFrame:
    """Of each batch the rows of its newest write, as a whole: what only an older write had is gone."""
    newest = rows.groupBy("batch_id").agg(F.max(RUN).alias("_newest"))
    return rows.join(newest, "batch_id").where(F.col(RUN) == F.col("_newest")).drop("_newest")


def publish(spark: SparkSession, table: str, folder: str) -> None:
    """Point ``table`` to ``folder`` in one step, creating it at first."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet")


def compact_store(spark: SparkSession, store: str, compacted: str, table: str) -> str:
    """Write the newest rows of every batch to a new folder under ``compacted`` and point ``table`` to it.

    ``store`` may hold only what was written since the last compaction: the
    table's present rows take part like one more write of their batches. Returns
    the new folder. The column ``_run`` keeps which write a row came from.
    """
    rows = None
    try:
        rows = spark.read.parquet(store).drop("batch_block").withColumn("batch_id", F.col("batch_id").cast("long"))
    except AnalysisException as error:
        if "UNABLE_TO_INFER_SCHEMA" not in str(error) and "PATH_NOT_FOUND" not in str(error):
            raise
    present = table_location(spark, table)
    if present:
        kept = spark.read.parquet(present)
        # A row both in the store and in the table has the same run in both; the store's is taken.
        rows = kept if rows is None else rows.unionByName(kept.join(rows.select("batch_id", RUN).distinct(), ["batch_id", RUN], "left_anti"))
    if rows is None:
        raise ValueError(f"nothing to compact in {store}")
    folder = f"{compacted}/{new_run_id()}"
    columns = ["batch_id", *[c for c in rows.columns if c not in ("batch_id", RUN)], RUN]
    # Tasks merge to large files at run time; batches stay together, so a filter on them skips files.
    by_batch = newest_batches(rows).select(*columns).repartitionByRange(F.col("batch_id")).sortWithinPartitions("batch_id")
    by_batch.write.parquet(folder)
    publish(spark, table, folder)
    return folder
