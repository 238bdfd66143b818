"""Micro-batch membership from the offset log.

A micro-batch read, per topic partition, the offsets ``from_offset <=
offset < until_offset``. Consecutive ranges of a partition meet, so every
record lies in exactly one batch. Assigning records to batches is a range
join; Spark has no native one, so it is expressed as an equi-join on
``(topic, partition, offset bucket)`` plus the range condition:

* buckets are ``offset >> bits`` with ``2**bits`` close to the median
  width of a non-empty range, computed by a scalar subquery over the log.
  Each record then meets about two candidate ranges, and each range is
  copied to about ``width / 2**bits + 1`` buckets, so the join stays
  linear at any volume;
* the join key spreads a hot Kafka partition over many buckets, so a
  partition that holds a third of all records still splits into many
  tasks;
* Spark (and AQE at run time) decides between a broadcast of the range
  side and a shuffle join from its measured size; nothing is forced.

Every candidate range is checked, none is capped, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import INPUT_TOPIC


def batches(log: DataFrame) -> DataFrame:
    """The distinct ``(batch_id, batch_time)`` of the log: the batch spine.

    Empty batches are included; repeated log rows count once.
    """
    return log.select("batch_id", "batch_time").distinct()


def topic_ranges(log: DataFrame, topic: str = INPUT_TOPIC) -> DataFrame:
    """Distinct offset ranges one topic's partitions were read in, per batch."""
    return (
        log.where(F.col("topic") == topic)
        .select("batch_id", "batch_time", "topic", "partition", "from_offset", "until_offset")
        .distinct()
    )


# Buckets per chunk in the two-level expansion of wide ranges.
CHUNK_BITS = 16


def _shiftright(col: Column, bits: Column) -> Column:
    return F.call_function("shiftright", col, bits)


def bucket_bits(ranges: DataFrame) -> Column:
    """Scalar subquery: log2 of the offset bucket width for the range join.

    The width follows the median width of a non-empty range, not the mean:
    the batch that reads a restart backlog can span as many offsets as all
    other batches together, and a mean would make buckets so wide that every
    ordinary record met dozens of candidate ranges. Any width gives exact
    results; the median keeps candidates near two per record, and the few
    wide ranges are copied to more buckets instead.
    """
    span = F.col("until_offset") - F.col("from_offset")
    median = F.percentile_approx(span, 0.5, 1000)
    return (
        ranges.where(span > 0)
        .agg(
            F.least(
                F.lit(40),
                F.greatest(F.lit(0), F.coalesce(F.ceil(F.log2(median)), F.lit(0))),
            )
            .cast("int")
            .alias("bits")
        )
        .scalar()
    )


def assign_batches(
    records: DataFrame, log: DataFrame, topic: str = INPUT_TOPIC, how: str = "inner"
) -> DataFrame:
    """Attach ``batch_id`` and ``batch_time`` to each record the log covers.

    ``records`` needs ``topic``, ``partition`` and ``offset``; all its other
    columns are kept. With ``how="inner"``, records of other topics or
    outside every logged range give no row; with ``how="left"`` they keep
    a null batch. The output also has ``_bucket``, the join key, so a
    following de-duplication that groups by ``(topic, partition, _bucket,
    offset, ...)`` can reuse the join's partitioning instead of shuffling
    again.
    """
    ranges = topic_ranges(log, topic).where(F.col("until_offset") > F.col("from_offset"))
    bits = bucket_bits(ranges)
    first = _shiftright(F.col("from_offset"), bits)
    last = _shiftright(F.col("until_offset") - 1, bits)
    # Two-level expansion: a range first becomes chunks of 2**CHUNK_BITS
    # buckets, spread over tasks, then each chunk its buckets. A backlog range that
    # spans a third of all offsets never builds one huge array in one task.
    chunks = ranges.select(
        "batch_id",
        "batch_time",
        F.col("topic").alias("_r_topic"),
        F.col("partition").alias("_r_partition"),
        "from_offset",
        "until_offset",
        first.alias("_first"),
        last.alias("_last"),
        F.explode(
            F.sequence(F.shiftright(first, CHUNK_BITS), F.shiftright(last, CHUNK_BITS))
        ).alias("_chunk"),
    ).repartition("_r_topic", "_r_partition", "_chunk")
    chunk_start = F.shiftleft(F.col("_chunk"), CHUNK_BITS)
    range_buckets = chunks.select(
        "batch_id",
        "batch_time",
        "_r_topic",
        "_r_partition",
        "from_offset",
        "until_offset",
        F.explode(
            F.sequence(
                F.greatest(F.col("_first"), chunk_start),
                F.least(F.col("_last"), chunk_start + F.lit((1 << CHUNK_BITS) - 1)),
            )
        ).alias("_r_bucket"),
    )
    keyed = records.withColumn("_bucket", _shiftright(F.col("offset"), bits))
    if how == "inner":
        keyed = keyed.where(F.col("topic") == topic)
    cond = (
        (F.col("topic") == F.col("_r_topic"))
        & (F.col("partition") == F.col("_r_partition"))
        & (F.col("_bucket") == F.col("_r_bucket"))
        & (F.col("offset") >= F.col("from_offset"))
        & (F.col("offset") < F.col("until_offset"))
    )
    return keyed.join(range_buckets, cond, how).drop(
        "_r_topic", "_r_partition", "_r_bucket", "from_offset", "until_offset"
    )


def batch_records(
    records: DataFrame,
    log: DataFrame,
    payload: list[str] | None = None,
    topic: str = INPUT_TOPIC,
    how: str = "inner",
) -> DataFrame:
    """Distinct records with the batch that read them.

    ``records`` may hold repeated deliveries; copies are identical, so the
    distinct row set over ``(key, batch, payload)`` has one row per record.
    Grouping by a superset of the join key lets Spark keep the join's hash
    partitioning: the records side is shuffled once for both steps.
    """
    payload = payload or []
    assigned = assign_batches(
        records.select("topic", "partition", "offset", *payload), log, topic, how
    )
    return (
        assigned.select("topic", "partition", "_bucket", "offset", "batch_id", "batch_time", *payload)
        .distinct()
        .drop("_bucket")
    )


def with_spine(per_batch: DataFrame, spine: DataFrame, zeros: dict[str, object]) -> DataFrame:
    """Left-join per-batch results to the batch spine, filling empty batches.

    Both sides have one row per batch, so this join scales with the number
    of batches (8,640 a day), not with the number of records.
    """
    joined = spine.join(per_batch.drop("batch_time"), "batch_id", "left")
    return joined.fillna(zeros) if zeros else joined
