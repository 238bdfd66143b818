"""Batch replay of stored records through the recorded micro-batches.

The offset log says which offsets each micro-batch read, so a replay can
rebuild every output of the live job for every batch in one Spark job:
the batch stands in as a ``batch_id`` column instead of a separate run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import COUNT_TOPIC, INPUT_TOPIC, REPORT_TOPIC, count_message
from tagstream.operators.batches import batch_records, batches, with_spine
from tagstream.operators.hashtags import reports, tag_counts
from tagstream.operators.records import tag_arrays, tag_occurrences
from tagstream.operators.totals import running_total, total_changes

CONSOLE = "console"


def tagged_batch_records(records: DataFrame, log: DataFrame, topic: str = INPUT_TOPIC) -> DataFrame:
    """Distinct records with their batch and hashtag array.

    Tags are extracted before the shuffle, so the join moves tag arrays,
    not post text.
    """
    return batch_records(tag_arrays(records), log, payload=["tags"], topic=topic)


def batch_tag_stats(batch_recs: DataFrame) -> DataFrame:
    """One aggregate per batch and tag that carries both record and tag counts.

    ``posexplode_outer`` gives each record one row per tag, or one row with
    a null tag when it has none; ``records`` counts each record once, on its
    first row. So record counts (sum of ``records`` per batch) and tag counts
    (rows with a tag) come from the same small table, and the record-level
    data is shuffled once for both.
    """
    rows = batch_recs.select(
        "batch_id", "batch_time", F.posexplode_outer("tags").alias("pos", "hashtag")
    )
    return rows.groupBy("batch_id", "batch_time", "hashtag").agg(
        F.count("hashtag").alias("n"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("records"),
    )


def counts_from_stats(stats: DataFrame, spine: DataFrame) -> DataFrame:
    """``(batch_id, batch_time, n)`` records per batch, from ``batch_tag_stats``."""
    per_batch = stats.groupBy("batch_id").agg(F.sum("records").cast("long").alias("n"))
    return with_spine(per_batch, spine, {"n": 0})


def tag_counts_from_stats(stats: DataFrame) -> DataFrame:
    """``(batch_id, batch_time, hashtag, n)`` from ``batch_tag_stats``."""
    return stats.where(F.col("hashtag").isNotNull()).select("batch_id", "batch_time", "hashtag", "n")


def batch_counts(batch_recs: DataFrame, spine: DataFrame) -> DataFrame:
    """``(batch_id, batch_time, n)`` for every batch of the spine, 0 if empty."""
    counts = batch_recs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return with_spine(counts, spine, {"n": 0})


def batch_tag_counts(batch_recs: DataFrame) -> DataFrame:
    """``(batch_id, batch_time, hashtag, n)``: occurrences per batch and tag."""
    occ = tag_occurrences(batch_recs.select("batch_id", "batch_time", "tags"))
    return tag_counts(occ, ["batch_id", "batch_time"])


def batch_reports(tag_counts_df: DataFrame, spine: DataFrame) -> DataFrame:
    """``(batch_id, batch_time, report)`` for every batch, '' when it has no tag."""
    return with_spine(reports(tag_counts_df, "batch_id"), spine, {"report": ""})


def batch_messages(counts: DataFrame, report: DataFrame) -> DataFrame:
    """The three outputs of each batch as ``(batch_id, batch_time, sink, value)``.

    Console line every batch; report every batch (may be ''); running total
    only for batches that read records.
    """
    totals = total_changes(running_total(counts))
    console = counts.select(
        "batch_id", "batch_time", F.lit(CONSOLE).alias("sink"), count_message("n").alias("value")
    )
    published = report.select(
        "batch_id", "batch_time", F.lit(REPORT_TOPIC).alias("sink"), F.col("report").alias("value")
    )
    changed = totals.select("batch_id", "batch_time", F.lit(COUNT_TOPIC).alias("sink"), "value")
    return console.unionByName(published).unionByName(changed)


def offset_log_messages(records: DataFrame, log: DataFrame) -> DataFrame:
    """Every message the live job produced, rebuilt from records and the log."""
    spine = batches(log)
    stats = batch_tag_stats(tagged_batch_records(records, log))
    counts = counts_from_stats(stats, spine)
    report = batch_reports(tag_counts_from_stats(stats), spine)
    return batch_messages(counts, report)
