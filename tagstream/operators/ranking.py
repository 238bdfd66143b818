"""Dense positions in a sort order, without one task per group.

``row_number()`` over a window puts a whole group (or, unpartitioned, the
whole table) into one task. A micro-batch that reads a restart backlog can
hold a third of all records, so its tags would all land in one task.

Here the rows are range-partitioned by ``(group, order)`` and sorted within
each partition, so a large group spreads over many partitions. The result
is checkpointed so the partition contents are fixed. A row's position is
its index inside its partition and group, plus the number of rows of the
same group in earlier partitions; those counts come from a small table of
one row per (partition, group) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import shared_dir

_INDEX_BITS = 33


def rank_in_order(
    df: DataFrame, order: list[Column], out: str = "pos", by: list[str] | None = None
) -> DataFrame:
    """Add ``out``: 1-based position of each row within its ``by`` group (or overall).

    ``order`` must break all ties within a group for positions to be
    deterministic. Uses the session's checkpoint folder.
    """
    by = by or []
    shared_dir(df.sparkSession)  # the checkpoint below needs the shared folder
    keys = [F.col(c) for c in by] + list(order)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # A reliable checkpoint pins the range boundaries: both uses below see
    # the same partitions even if a task is recomputed after a lost executor.
    fixed = ordered.checkpoint(eager=True)
    pid = F.spark_partition_id().cast("long")
    indexed = fixed.withColumn("_pid", pid).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(pid, _INDEX_BITS)
    )
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        indexed.groupBy("_pid", *by)
        .agg(F.count(F.lit(1)).alias("_size"), F.min("_idx").alias("_first"))
        .withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .drop("_size")
    )
    return (
        indexed.join(pieces, ["_pid", *by])
        .withColumn(out, (F.col("_start") + F.col("_idx") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_idx", "_first", "_start")
    )


def global_rank(df: DataFrame, order: list[Column], out: str = "pos") -> DataFrame:
    """Add ``out``: 1-based position of each row in the total order ``order``."""
    return rank_in_order(df, order, out)
