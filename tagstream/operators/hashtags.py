"""Hashtag counting, ranking and report building, per micro-batch or overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.text import report_line, report_of_lines
from tagstream.operators.ranking import rank_in_order


def tag_counts(occurrences: DataFrame, by: list[str]) -> DataFrame:
    """Occurrences of each distinct tag per group ``by`` (case kept), as ``n``.

    A partial + final hash aggregate: a tag that holds a large share of all
    uses is pre-counted in every map task and shuffles one row per task.
    """
    return occurrences.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("n"))


def rank_order():
    """Report order: count descending, then tag in code-point order."""
    return [F.col("n").desc(), F.col("hashtag").asc()]


def rank_within(counts: DataFrame, by: str | list[str], out: str = "pos") -> DataFrame:
    """1-based rank of each tag inside its group, no gaps, none dropped.

    A group (a micro-batch) may be very large, for example the batch that
    reads the backlog after a restart, so ranking range-partitions the rows
    instead of giving each group one task.
    """
    by = [by] if isinstance(by, str) else by
    return rank_in_order(counts, rank_order(), out, by).withColumn(out, F.col(out).cast("int"))


def top_k(counts: DataFrame, by: str | list[str], k: int, out: str = "pos") -> DataFrame:
    """The ``k`` highest-ranked tags of each group.

    ``row_number() <= k`` plans as a WindowGroupLimit, which keeps only the
    top ``k`` rows per group in each map task before the shuffle, so even a
    huge group sends at most ``k`` rows per task.
    """
    by = [by] if isinstance(by, str) else by
    w = Window.partitionBy(*by).orderBy(*rank_order())
    return counts.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def with_lines(counts: DataFrame) -> DataFrame:
    """Add ``line``: tag, '|', count, newline."""
    return counts.withColumn("line", report_line("hashtag", "n"))


def reports(counts: DataFrame, by: str | list[str] = "batch_id") -> DataFrame:
    """One report string per group: its lines by count desc, tag asc.

    The report is the payload of one bus message, so each group's lines
    meet in one task by definition. Its size is bounded by the group's
    distinct tags; ``report_sizes`` flags groups whose message would be too
    large before anything is sent.
    """
    by = [by] if isinstance(by, str) else by
    return with_lines(counts).groupBy(*by).agg(report_of_lines().alias("report"))


def report_sizes(counts: DataFrame, by: str | list[str] = "batch_id") -> DataFrame:
    """Distinct tags and UTF-8 byte length of each group's report.

    Line order does not change the length, so this sums line lengths with
    an ordinary aggregate and never builds the string.
    """
    by = [by] if isinstance(by, str) else by
    return (
        with_lines(counts)
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("tags"),
            F.sum(F.octet_length("line")).cast("long").alias("report_bytes"),
        )
    )
