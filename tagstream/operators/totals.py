"""Running totals over micro-batches, computed as distributed prefix sums.

A window ordered over all batches with no partition would move every row
into one task. Instead, batches are cut into blocks of consecutive ids:
each block runs its own window, and a block's offset is the sum of the
blocks before it, taken over a table of one row per block. Rows per task
are bounded by the block size, whatever the span of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def running_sum(
    df: DataFrame, order: str, value: str | dict[str, str], out: str | None = None, block: int = BLOCK
) -> DataFrame:
    """Add running sums over rows with ``order`` <= this row's.

    ``value`` and ``out`` name one column and its running sum; or ``value``
    maps several value columns to their output names, all computed in the
    same pass. ``order`` is an integral column with one row per value (a
    batch id or a time slot number).
    """
    sums = value if isinstance(value, dict) else {value: out}
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    d = df.withColumn("_blk", blk)
    inside = Window.partitionBy("_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for i, v in enumerate(sums):
        d = d.withColumn(f"_in{i}", F.sum(v).over(inside))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = d.groupBy("_blk").agg(*[F.sum(v).alias(f"_bsum{i}") for i, v in enumerate(sums)])
    for i in range(len(sums)):
        offsets = offsets.withColumn(f"_off{i}", F.coalesce(F.sum(f"_bsum{i}").over(before), F.lit(0)))
    offsets = offsets.drop(*[f"_bsum{i}" for i in range(len(sums))])
    d = d.join(offsets, "_blk")
    for i, o in enumerate(sums.values()):
        d = d.withColumn(o, (F.col(f"_off{i}") + F.col(f"_in{i}")).cast("long"))
    return d.drop("_blk", *[f"_in{i}" for i in range(len(sums))], *[f"_off{i}" for i in range(len(sums))])


def running_total(counts: DataFrame, order: str = "batch_id", n: str = "n") -> DataFrame:
    """Add ``total``: 64-bit cumulative count up to and including each batch."""
    return running_sum(counts, order, n, "total")


def resettable_total(
    counts: DataFrame, order: str = "batch_id", n: str = "n", reset: str = "reset"
) -> DataFrame:
    """Add ``total`` where a batch with ``reset`` restarts the count at its own ``n``.

    With ``cum`` the plain running sum and ``seg`` the running number of
    resets, a batch's total is ``cum - base(seg)``, where ``base`` is the
    running sum just before the reset that opened the segment. All three are
    prefix sums, so no window ever spans all batches in one task.
    """
    flagged = counts.withColumn("_r", F.col(reset).cast("long"))
    seg = running_sum(flagged, order, {n: "_cum", "_r": "_seg"})
    bases = seg.where(F.col(reset)).select(
        "_seg", (F.col("_cum") - F.col(n)).alias("_base")
    )
    return (
        seg.join(bases, "_seg", "left")
        .withColumn("total", (F.col("_cum") - F.coalesce(F.col("_base"), F.lit(0))).cast("long"))
        .drop("_r", "_cum", "_seg", "_base")
    )


def total_changes(totals: DataFrame, n: str = "n") -> DataFrame:
    """Totals of batches where the total moved, i.e. batches with records.

    ``value`` is the total as decimal text, the payload of the count topic.
    """
    return totals.where(F.col(n) > 0).withColumn("value", F.col("total").cast("string"))
