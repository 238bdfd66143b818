"""Bounded-memory estimates: distinct tags per batch, heavy-hitter tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(occurrences: DataFrame, by: list[str], rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``hashtag`` per group, as ``distinct_est``.

    Each task keeps one fixed-size register array per group; partial
    sketches merge in the final aggregate. ``rsd=0.02`` keeps typical
    errors far inside 10%; small groups are counted exactly by the
    sketch's sparse mode.
    """
    return occurrences.groupBy(*by).agg(
        F.approx_count_distinct("hashtag", rsd).cast("double").alias("distinct_est")
    )


def heavy_hitters(occurrences: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Tags holding at least ``share`` of all uses, with their use counts.

    Pass one runs Spark's frequent-items sketch (Karp et al.), which keeps
    at most ``1/support`` counters per task and returns a superset of the
    tags above ``support``. Pass two marks each use with its tag if the tag
    is a candidate (a broadcast list bounded by ``1/support``) and counts
    per mark, so the total of all uses and the exact candidate counts come
    from one aggregate of at most ``1/support + 1`` groups. The ``share``
    cut then uses exact counts, so no tag below ``share`` slips in.
    """
    if not 0 < support < share:
        raise ValueError("support must be positive and below share")
    candidates = occurrences.select("hashtag").freqItems(["hashtag"], support).select(
        F.explode("hashtag_freqItems").alias("_candidate")
    )
    marked = occurrences.select("hashtag").join(
        F.broadcast(candidates), F.col("hashtag") == F.col("_candidate"), "left"
    )
    counts = marked.groupBy("_candidate").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("_candidate").isNotNull() & (F.col("n") >= F.lit(share) * F.col("_total")))
        .select(F.col("_candidate").alias("hashtag"), F.col("n").cast("double").alias("n_est"))
    )


RANGE_MINUTES = 10


def batch_sketches(occurrences: DataFrame, spine: DataFrame) -> DataFrame:
    """One mergeable distinct-count sketch of each batch's tags, null for batches without tags.

    A sketch takes a few kilobytes at most, however many tags the batch has.
    """
    sketches = occurrences.groupBy("batch_id").agg(F.hll_sketch_agg("hashtag", F.lit(12)).alias("sketch"))
    return spine.join(sketches, "batch_id", "left").select("batch_id", "batch_time", "sketch")


def distinct_in_ranges(sketches: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Distinct tags in the batches of (range_end - minutes, range_end], for every tenth minute.

    ``lengths`` are multiples of ten minutes. Batches are merged into ten-minute
    slots first, so a range merges its slots, not its batches.
    """
    slot = F.ceil(F.unix_micros("batch_time") / F.lit(RANGE_MINUTES * 60_000_000)).alias("slot")
    slots = sketches.groupBy(slot).agg(F.hll_union_agg("sketch").alias("sketch"))
    ends = slots.agg(F.min("slot").alias("first"), F.max("slot").alias("last")).where("first IS NOT NULL")
    minutes = F.explode(F.array(*[F.lit(m) for m in lengths])).alias("minutes")
    spine = ends.select(F.explode(F.sequence("first", "last")).alias("end")).select("end", minutes)
    reach = slots.select("slot", "sketch", minutes)
    reach = reach.select("minutes", "sketch", F.explode(F.sequence("slot", F.col("slot") + (F.col("minutes") / RANGE_MINUTES).cast("long") - 1)).alias("end"))
    merged = reach.where("sketch IS NOT NULL").groupBy("end", "minutes").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    return spine.join(merged, ["end", "minutes"], "left").select(
        F.timestamp_seconds(F.col("end") * (RANGE_MINUTES * 60)).alias("range_end"), "minutes", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("distinct_est")
    )
