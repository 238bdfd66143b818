"""Landing audits: offset ranges against landed records, producer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import INPUT_TOPIC
from tagstream.operators.batches import assign_batches, topic_ranges


def range_audit(records: DataFrame, log: DataFrame, topic: str = INPUT_TOPIC) -> DataFrame:
    """Per logged range: offsets spanned, distinct offsets found, gaps, extra copies.

    Counting distinct offsets is a two-level aggregate (per offset, then per
    range) instead of a ``count(DISTINCT)``, so both levels are partial hash
    aggregates.
    """
    ranges = topic_ranges(log, topic).select("batch_id", "partition", "from_offset", "until_offset")
    ranges = ranges.dropDuplicates(["batch_id", "partition"])
    # Grouping by a superset of the join key (topic, partition, _bucket)
    # reuses the join's partitioning: records are shuffled once.
    per_offset = (
        assign_batches(records.select("topic", "partition", "offset"), log, topic)
        .groupBy("topic", "partition", "_bucket", "offset", "batch_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_range = per_offset.groupBy("batch_id", "partition").agg(
        F.count(F.lit(1)).alias("found"), F.sum("_rows").alias("_rows")
    )
    return (
        ranges.join(per_range, ["batch_id", "partition"], "left")
        .fillna({"found": 0, "_rows": 0})
        .select(
            "batch_id",
            "partition",
            (F.col("until_offset") - F.col("from_offset")).alias("span"),
            F.col("found").cast("long").alias("found"),
            (F.col("until_offset") - F.col("from_offset") - F.col("found")).alias("missing"),
            (F.col("_rows") - F.col("found")).cast("long").alias("extra_rows"),
        )
    )


def lag_seconds(batch_time: str = "batch_time", ts: str = "timestamp", ts_type: str = "timestampType"):
    """Batch time minus producer time in seconds; null when the producer set no time."""
    lag = (F.unix_micros(F.col(batch_time)) - F.unix_micros(F.col(ts))) / F.lit(1_000_000.0)
    return F.when(F.col(ts_type) != -1, lag)


def lag_stats(batch_recs: DataFrame, late_after: float = 20.0) -> DataFrame:
    """Per batch: records with a producer time, their min, max and mean lag, late ones."""
    with_lag = batch_recs.withColumn("_lag", lag_seconds())
    return with_lag.groupBy("batch_id").agg(
        F.count("_lag").alias("timed"),
        F.min("_lag").alias("min_lag"),
        F.max("_lag").alias("max_lag"),
        F.avg("_lag").alias("avg_lag"),
        F.count(F.when(F.col("_lag") > late_after, 1)).alias("late"),
    )
