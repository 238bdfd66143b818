"""The running-total ledger: one row per batch, resumable and idempotent.

``total(b) = total(b-1) + n(b)``. Each run reads the last commit mark,
processes only the batches after it, appends one row per batch with the
offsets it read up to, and writes its own mark last. A run that dies before
its mark is redone: for readers the newest row of a batch replaces its
earlier ones, so no batch is lost or counted twice. A stopped job restarts
from the saved state, not from the first batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.text import INPUT_TOPIC
from tagstream.operators.batches import batch_records, batches, topic_ranges
from tagstream.operators.joins import within_spans
from tagstream.operators.records import may_have_tags
from tagstream.operators.totals import running_sum
from tagstream.plans.replay import batch_counts
from tagstream.sinks.writers import read_batch_blocks, read_table, write_batch_blocks, write_table

LEDGER_COLUMNS = ["batch_id", "batch_time", "n", "total"]


def ledger_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """``(last committed batch_id, its total)``, or ``(-1, 0)`` for a new ledger."""
    try:
        marks = spark.read.parquet(f"{path}/_commits")
    except AnalysisException:
        return -1, 0
    last = marks.agg(F.max(F.struct("batch_id", "total"))).first()[0]
    return (int(last["batch_id"]), int(last["total"])) if last else (-1, 0)


def pending_records(records: DataFrame, pending: DataFrame) -> DataFrame:
    """The records between the first and last offset that ``pending`` read in their partition."""
    ranges = topic_ranges(pending, INPUT_TOPIC)
    return records.where(
        within_spans(ranges, ["topic", "partition"], "offset", "from_offset", F.col("until_offset") - 1)
    )


def advance(
    spark: SparkSession,
    records: DataFrame,
    log: DataFrame,
    path: str,
    until_batch: int | None = None,
) -> DataFrame:
    """Process the logged batches after the ledger's last one (up to ``until_batch``).

    The scan takes the offset bounds of those batches, so a resumed run skips
    the row groups of earlier records. ``offsets`` in a stored row are the
    offsets up to which the batch read each topic partition. Returns the rows
    this run wrote, read from ``path``.
    """
    last, base = ledger_state(spark, path)
    pending = log.where(F.col("batch_id") > last)
    if until_batch is not None:
        pending = pending.where(F.col("batch_id") <= until_batch)
    upto = pending.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return spark.createDataFrame([], "batch_id long, batch_time timestamp, n long, total long")
    counts = batch_counts(batch_records(pending_records(records, pending), pending), batches(pending))
    ends = pending.groupBy("batch_id").agg(
        F.sort_array(F.collect_set(F.struct("topic", "partition", "until_offset"))).alias("offsets")
    )
    rows = running_sum(counts, "batch_id", "n", "_run").join(ends, "batch_id").select(
        "batch_id", "batch_time", "n", (F.col("_run") + F.lit(base)).cast("long").alias("total"), "offsets"
    )
    write_batch_blocks(rows, path)
    written = read_batch_blocks(spark, path, LEDGER_COLUMNS).where(F.col("batch_id").between(last + 1, upto))
    total = written.where(F.col("batch_id") == upto).first()["total"]
    mark = spark.createDataFrame([(int(upto), int(total))], "batch_id long, total long")
    mark.coalesce(1).write.mode("append").parquet(f"{path}/_commits")
    return written


def stop_batch(log: DataFrame, interval_seconds: int = 10) -> DataFrame:
    """One-row frame: the last batch before the trigger times jump (a stop).

    Pairs each batch with the next id by an equi-join, so no window has to
    see all batches at once.
    """
    spine = batches(log)
    nxt = spine.select(
        (F.col("batch_id") - 1).alias("batch_id"), F.col("batch_time").alias("_next_time")
    )
    gap = F.unix_micros("_next_time") - F.unix_micros("batch_time")
    return (
        spine.join(nxt, "batch_id")
        .where(gap > F.lit(interval_seconds * 1_000_000))
        .agg(F.min("batch_id").alias("batch_id"))
    )


# --- per-tag running totals -------------------------------------------------------


def _committed(spark: SparkSession, path: str) -> int:
    """Last batch id a tag-total run committed, or -1."""
    try:
        marks = spark.read.parquet(f"{path}/commits")
    except AnalysisException:
        return -1
    last = marks.agg(F.max("mark")).first()[0]
    return -1 if last is None else int(last)


def advance_tag_totals(
    spark: SparkSession,
    records: DataFrame,
    log: DataFrame,
    path: str,
    until_batch: int | None = None,
) -> DataFrame:
    """Per batch and tag used in it: uses in the batch and since the first batch.

    Resumable: ``path/snapshot/upto=K`` holds every tag's total after the
    last committed batch K, so a run after a stop joins only the new batches
    with that snapshot instead of recounting the history. Rows go to
    ``path/rows`` (newest per batch wins), then the new snapshot, then the
    commit mark; a run that dies before its mark is simply redone.
    Returns the rows this run wrote, read from ``path``: consume them before
    the next run on the same folder rewrites its files.
    """
    from pyspark.sql import Window

    from tagstream.plans.replay import batch_tag_counts, tagged_batch_records
    last = _committed(spark, path)
    pending = log.where(F.col("batch_id") > last)
    if until_batch is not None:
        pending = pending.where(F.col("batch_id") <= until_batch)
    upto = pending.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return spark.createDataFrame([], "batch_id long, hashtag string, n long, total long")
    if last >= 0:
        base = read_table(spark, f"{path}/snapshot/upto={last}").withColumnRenamed("total", "_base")
    else:
        base = spark.createDataFrame([], "hashtag string, _base long")

    counts = batch_tag_counts(tagged_batch_records(may_have_tags(pending_records(records, pending)), pending))
    run = Window.partitionBy("hashtag").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        counts.withColumn("_run", F.sum("n").over(run))
        .join(base, "hashtag", "left")
        .select(
            "batch_id",
            "hashtag",
            "n",
            (F.col("_run") + F.coalesce(F.col("_base"), F.lit(0))).cast("long").alias("total"),
        )
    )
    write_batch_blocks(rows, f"{path}/rows")
    written = read_batch_blocks(spark, f"{path}/rows", ["batch_id", "hashtag", "n", "total"]).where(
        (F.col("batch_id") > last) & (F.col("batch_id") <= upto)
    )
    latest = written.groupBy("hashtag").agg(F.max("total").alias("total"))
    snapshot = (
        base.join(latest, "hashtag", "full")
        .select("hashtag", F.coalesce(F.col("total"), F.col("_base")).alias("total"))
    )
    write_table(snapshot, f"{path}/snapshot/upto={upto}")
    # Marks only grow; the largest is the last committed batch.
    spark.createDataFrame([(int(upto),)], "mark long").write.mode("append").parquet(f"{path}/commits")
    return written
