"""Time-based groupings: sliding windows over batches, timestamp batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.text import epoch_micros

SLOTS_PER_CHUNK = 8640


def sliding_sums(
    per_batch: DataFrame,
    spine: DataFrame,
    window_seconds: int,
    keys: list[str],
    value: str = "n",
) -> DataFrame:
    """For each batch b, sum ``value`` per ``keys`` over batches with time in (t_b - w, t_b].

    Windows are chosen by time, not by a number of batches. A row counts from
    its own batch time until ``w`` later, so a key's sum changes only where
    a row enters or leaves. These changes are summed in time order, which
    gives spans of constant sum; only then do spans meet the batches inside
    them. The rows are shuffled once, by key, and never as one row per batch
    and key. A key has at most two changes per batch, however often it is used.

    A span starts less than ``w`` before any batch in it, so both meet on a time
    bucket of width ``w``: each batch has a copy for the two buckets in which
    its spans can start, and the exact time condition decides.
    """
    w = window_seconds * 1_000_000
    entered = F.col("_after") == 0
    changes = per_batch.repartition(*keys).withColumn("_after", F.explode(F.array(F.lit(0), F.lit(w)))).select(
        *keys,
        (epoch_micros("batch_time") + F.col("_after")).alias("_s"),
        F.when(entered, F.col(value)).otherwise(-F.col(value)).alias("_change"),
        F.when(entered, 1).otherwise(-1).alias("_rows"),
    )
    in_time = Window.partitionBy(*keys).orderBy("_s")
    spans = changes.select(
        *keys,
        "_s",
        F.lead("_s").over(in_time).alias("_until"),
        F.sum("_change").over(in_time).cast("long").alias(value),
        F.sum("_rows").over(in_time).alias("_rows"),
        F.floor(F.col("_s") / F.lit(w)).cast("long").alias("_tb"),
    ).where((F.col("_rows") > 0) & (F.col("_s") < F.col("_until")))
    t = epoch_micros("batch_time")
    targets = spine.select(
        "batch_id",
        "batch_time",
        t.alias("_t"),
        F.explode(
            F.sequence(
                F.floor((t - F.lit(w) + 1) / F.lit(w)).cast("long"),
                F.floor(t / F.lit(w)).cast("long"),
            )
        ).alias("_tb"),
    )
    inside = (F.col("_s") <= F.col("_t")) & (F.col("_t") < F.col("_until"))
    return spans.join(targets, "_tb").where(inside).select("batch_id", "batch_time", *keys, value)


def slot_of(ts: str, seconds: int):
    """Index of the ``seconds``-wide slot since the epoch holding ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def slot_spine(slots: DataFrame, slot: str = "slot") -> DataFrame:
    """Every slot index from the smallest to the largest in ``slots``.

    Built lazily in two steps, chunks then slots, so a long span becomes
    many small rows spread over tasks instead of one huge array.
    """
    bounds = slots.agg(F.min(slot).alias("_lo"), F.max(slot).alias("_hi"))
    chunks = bounds.select(
        "_lo",
        "_hi",
        F.explode(
            F.sequence(
                F.floor(F.col("_lo") / SLOTS_PER_CHUNK).cast("long"),
                F.floor(F.col("_hi") / SLOTS_PER_CHUNK).cast("long"),
            )
        ).alias("_chunk"),
    ).repartition("_chunk")
    return chunks.select(
        F.explode(
            F.sequence(
                F.greatest(F.col("_lo"), F.col("_chunk") * SLOTS_PER_CHUNK),
                F.least(F.col("_hi"), F.col("_chunk") * SLOTS_PER_CHUNK + SLOTS_PER_CHUNK - 1),
            )
        ).alias(slot)
    )


def slot_start(slot: str, seconds: int):
    """Start timestamp of a slot."""
    return F.timestamp_micros(F.col(slot) * F.lit(seconds * 1_000_000))


def slot_start_of(ts: str, seconds: int):
    """Start of the ``seconds``-wide slot holding ``ts`` (epoch-aligned, UTC)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(epoch_micros(ts) / F.lit(step)).cast("long") * F.lit(step))
