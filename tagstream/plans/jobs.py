"""Named jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and a folder holding
``tweet_records.parquet``, ``reset_records.parquet`` and
``batch_offsets.parquet``, and returns the job's result as a DataFrame.
Jobs that also deliver output (messages, ledgers, reject tables) write it
under a fresh folder inside the session's shared checkpoint folder and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions.json_object import json_object_flag
from tagstream.functions.json_tweets import with_tweet_fields
from tagstream.functions.text import (
    BATCH_SECONDS,
    COUNT_TOPIC,
    REPORT_TOPIC,
    RESET_TOPIC,
    count_message,
    decode_text,
    hashtags,
)
from tagstream.operators import audit, batches as B, hashtags as H, records as R, totals
from tagstream.operators.ranking import global_rank
from tagstream.operators.sketches import approx_distinct, batch_sketches, distinct_in_ranges, heavy_hitters
from tagstream.operators.windows import slot_of, slot_spine, slot_start, slot_start_of, sliding_sums
from tagstream.plans import backlog, ledger, replay
from tagstream.plans.ingest import CLEAN, QUARANTINE, ingest, merge_landing, read_ingested, read_merged, write_ingest
from tagstream.plans.ledger import stop_batch
from tagstream.session import run_dir
from tagstream.sinks.writers import (
    MESSAGE_COLUMNS,
    batch_messages,
    deliver,
    print_in_order,
    read_batch_blocks,
    read_table,
    write_batch_blocks,
    write_table,
)
from tagstream.sources.records import (
    RECORD_KEY,
    read_batch_log,
    read_kafka_range,
    read_records,
    stream_records,
    table_path,
    within_offsets,
)
from tagstream.streaming import offset_ranges, stateful
from tagstream.streaming.live_job import LiveJob, read_messages

REPORT_LIMIT_BYTES = 1_000_000


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the tweet topic, one row per delivered copy."""
    return read_records(spark, table_path(data_dir, "tweet_records"))


def load_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the reset topic."""
    return read_records(spark, table_path(data_dir, "reset_records"))


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset log: which offsets each micro-batch read."""
    return read_batch_log(spark, table_path(data_dir, "batch_offsets"))


def _batch_inputs(spark: SparkSession, data_dir: str, tags_only: bool = True):
    """Offset log, batch spine, and distinct records with batch and tag array.

    With ``tags_only``, records without a '#' are dropped before anything
    else: only their tags matter to the caller.
    """
    log = load_log(spark, data_dir)
    records = load_records(spark, data_dir)
    if tags_only:
        records = R.may_have_tags(records)
    recs = replay.tagged_batch_records(records, log)
    return log, B.batches(log), recs


# --- record level -----------------------------------------------------------


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the input topic once, stored columns unchanged."""
    return R.distinct_records(load_records(spark, data_dir))


def tweet_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value decoded to text, with the record's identity."""
    recs = load_records(spark, data_dir).select("topic", "partition", "offset", "value")
    return R.with_text(R.distinct_records(recs)).select("partition", "offset", "text")


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence of every record, in text order."""
    tags = R.distinct_records(R.tag_arrays(R.may_have_tags(load_records(spark, data_dir))))
    return R.tag_occurrences(tags, keep=["partition", "offset"]).select(
        "partition", "offset", "pos", "hashtag"
    )


def repeat_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records landed more than once, with their number of copies."""
    return R.repeat_deliveries(load_records(spark, data_dir)).select("partition", "offset", "copies")


# --- micro-batch membership and counts ---------------------------------------


def micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch that read each record, from the offset log."""
    log = load_log(spark, data_dir)
    return B.batch_records(load_records(spark, data_dir), log).select(
        "partition", "offset", "batch_id", "batch_time"
    )


def batch_tweet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read by each batch, empty batches included."""
    log = load_log(spark, data_dir)
    recs = B.batch_records(load_records(spark, data_dir), log)
    return replay.batch_counts(recs, B.batches(log)).select("batch_id", "batch_time", "n")


def batch_count_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the console status line of each batch, in batch order; return the lines."""
    counts = batch_tweet_count(spark, data_dir)
    path = run_dir(spark, "console_lines")
    write_batch_blocks(counts.select("batch_id", count_message("n").alias("message")), path)
    lines = read_batch_blocks(spark, path, ["batch_id", "message"])
    print_in_order(lines, "message")
    return lines


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every batch's status line on the console, in batch order; return them."""
    return batch_count_message(spark, data_dir).withColumnRenamed("message", "line")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each hashtag within each batch."""
    _, _, recs = _batch_inputs(spark, data_dir)
    return replay.batch_tag_counts(recs).select("batch_id", "batch_time", "hashtag", "n")


def rank_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag of each batch ranked by its count in the batch."""
    _, _, recs = _batch_inputs(spark, data_dir)
    counts = replay.batch_tag_counts(recs)
    return H.rank_within(counts, "batch_id").select("batch_id", "hashtag", "n", "pos")


def top_hashtags_per_batch(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each batch."""
    _, _, recs = _batch_inputs(spark, data_dir)
    counts = replay.batch_tag_counts(recs)
    return H.top_k(counts, "batch_id", k).select("batch_id", "pos", "hashtag", "n")


def hashtag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report line of each batch and tag."""
    _, _, recs = _batch_inputs(spark, data_dir)
    return H.with_lines(replay.batch_tag_counts(recs)).select("batch_id", "hashtag", "line")


def hashtag_report(
    spark: SparkSession, data_dir: str, brokers: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """The one-string hashtag report of each batch, '' for batches without tags.

    Each report is sent as one null-key message to the report topic: to
    ``brokers`` if given, and always to a message folder (``out_dir``, or a
    fresh one).
    """
    _, spine, recs = _batch_inputs(spark, data_dir)
    report = replay.batch_reports(replay.batch_tag_counts(recs), spine)
    messages = batch_messages(report, REPORT_TOPIC, "report", keep=("batch_time",))
    sent = deliver(messages, out_dir or run_dir(spark, "report_messages"), brokers)
    return sent.select("batch_id", "batch_time", F.col("value").alias("report"))


def hashtag_report_sink(spark: SparkSession, data_dir: str, brokers: str | None = None) -> DataFrame:
    """Deliver every batch's report, empty ones too, and return the messages sent."""
    out = run_dir(spark, "report_messages")
    hashtag_report(spark, data_dir, brokers, out)
    return read_batch_blocks(spark, out, MESSAGE_COLUMNS)


def report_size_check(spark: SparkSession, data_dir: str, limit: int = REPORT_LIMIT_BYTES) -> DataFrame:
    """Distinct tags and report size of each batch, flagged over the message limit."""
    _, spine, recs = _batch_inputs(spark, data_dir)
    sizes = H.report_sizes(replay.batch_tag_counts(recs), "batch_id")
    return (
        B.with_spine(sizes, spine, {"tags": 0, "report_bytes": 0})
        .withColumn("over_limit", F.col("report_bytes") > F.lit(limit))
        .select("batch_id", "tags", "report_bytes", "over_limit")
    )


def batch_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, tagged records, tag uses and distinct tags of each batch."""
    _, spine, recs = _batch_inputs(spark, data_dir, tags_only=False)
    stats = replay.batch_tag_stats(recs)
    tagged = F.col("hashtag").isNotNull()
    summary = stats.groupBy("batch_id").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum(F.when(tagged, F.col("records")).otherwise(0)).cast("long").alias("tagged"),
        F.sum("n").cast("long").alias("uses"),
        F.count(F.when(tagged, 1)).alias("distinct_tags"),
    )
    zeros = {"records": 0, "tagged": 0, "uses": 0, "distinct_tags": 0}
    return B.with_spine(summary, spine, zeros).select(
        "batch_id", "batch_time", "records", "tagged", "uses", "distinct_tags"
    )


def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hashtags of each batch, 0 for batches without tags."""
    _, spine, recs = _batch_inputs(spark, data_dir)
    occ = R.tag_occurrences(recs.select("batch_id", "tags"))
    est = approx_distinct(occ, ["batch_id"])
    return B.with_spine(est, spine, {"distinct_est": 0.0}).select("batch_id", "distinct_est")


def batch_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far producer timestamps lag each batch's trigger time."""
    log = load_log(spark, data_dir)
    recs = B.batch_records(load_records(spark, data_dir), log, payload=["timestamp", "timestampType"])
    stats = audit.lag_stats(recs)
    return B.with_spine(stats, B.batches(log), {"timed": 0, "late": 0}).select(
        "batch_id", "batch_time", "timed", "min_lag", "max_lag", "avg_lag", "late"
    )


def offset_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged range against the landed records: span, found, missing, extra copies."""
    return audit.range_audit(load_records(spark, data_dir), load_log(spark, data_dir))


# --- running totals -----------------------------------------------------------


def running_tweet_total(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Cumulative record count after each batch, written as a per-batch ledger."""
    counts = batch_tweet_count(spark, data_dir)
    ledger = totals.running_total(counts).select("batch_id", "batch_time", "n", "total")
    path = ledger_dir or run_dir(spark, "running_tweet_total")
    write_batch_blocks(ledger, path)
    return read_batch_blocks(spark, path, ["batch_id", "batch_time", "n", "total"])


def total_changes(
    spark: SparkSession, data_dir: str, brokers: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """The running total as count-topic text, for batches where it changed.

    Each value is sent as one null-key message to the count topic: to
    ``brokers`` if given, and always to a message folder (``out_dir``, or a
    fresh one).
    """
    counts = batch_tweet_count(spark, data_dir)
    changes = totals.total_changes(totals.running_total(counts))
    messages = batch_messages(changes, COUNT_TOPIC, "value", keep=("total",))
    sent = deliver(messages, out_dir or run_dir(spark, "total_messages"), brokers)
    return sent.select("batch_id", "total", "value")


def tweet_total_sink(spark: SparkSession, data_dir: str, brokers: str | None = None) -> DataFrame:
    """Deliver every changed running total and return the messages sent."""
    out = run_dir(spark, "total_messages")
    total_changes(spark, data_dir, brokers, out)
    return read_batch_blocks(spark, out, MESSAGE_COLUMNS)


def resettable_tweet_total(
    spark: SparkSession, data_dir: str, brokers: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Running total where a batch that read a reset record restarts at its own count.

    The total of every batch that read tweets is sent as decimal text to the
    count topic: to ``brokers`` if given, and always to a message folder
    (``out_dir``, or a fresh one).
    """
    log = load_log(spark, data_dir)
    spine = B.batches(log)
    counts = replay.batch_counts(B.batch_records(load_records(spark, data_dir), log), spine)
    reset_batches = (
        B.batch_records(load_resets(spark, data_dir), log, topic=RESET_TOPIC)
        .select("batch_id")
        .distinct()
        .withColumn("reset", F.lit(True))
    )
    flagged = counts.join(reset_batches, "batch_id", "left").fillna({"reset": False})
    columns = ["batch_id", "batch_time", "n", "reset", "total"]
    path = run_dir(spark, "resettable_total")
    write_batch_blocks(totals.resettable_total(flagged).select(*columns), path)
    result = read_batch_blocks(spark, path, columns)
    messages = batch_messages(result.where(F.col("n") > 0), COUNT_TOPIC, "total")
    deliver(messages, out_dir or run_dir(spark, "total_messages"), brokers)
    return result


def running_hashtag_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per batch and tag used in it: count in the batch and cumulative count.

    Runs through the resumable per-tag totals: a later run on the same
    ``state_dir`` continues from the saved totals. The window is
    partitioned by tag; a tag's rows are at most one per batch, so even the
    hottest tag's partition is bounded by the batch count.
    """
    path = state_dir or run_dir(spark, "tag_totals")
    ledger.advance_tag_totals(spark, load_records(spark, data_dir), load_log(spark, data_dir), path)
    return read_batch_blocks(spark, f"{path}/rows", ["batch_id", "hashtag", "n", "total"])


# --- whole stream -------------------------------------------------------------


def all_time_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag over the whole stream: uses, tweets using it, overall rank."""
    tags = R.distinct_records(R.tag_arrays(R.may_have_tags(load_records(spark, data_dir))))
    counts = R.tag_uses(tags).groupBy("hashtag").agg(
        F.sum("k").cast("long").alias("n"), F.count(F.lit(1)).alias("tweets")
    )
    return global_rank(counts, H.rank_order(), "pos").select("hashtag", "n", "tweets", "pos")


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags holding at least 1% of all tag uses, with their counts."""
    tags = R.distinct_records(R.tag_arrays(R.may_have_tags(load_records(spark, data_dir))))
    return heavy_hitters(R.tag_occurrences(tags, keep=[]))


# --- replay of the live job ------------------------------------------------------


def offset_log_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All console lines, reports and changed totals of the live job, per batch.

    The messages are appended to ``out_dir`` (folders of consecutive batch
    ids); for readers, a rerun's messages of a batch replace its earlier ones.
    """
    msgs = replay.offset_log_messages(load_records(spark, data_dir), load_log(spark, data_dir))
    path = out_dir or run_dir(spark, "offset_log_replay")
    write_batch_blocks(msgs, path)
    return read_batch_blocks(spark, path, ["batch_id", "batch_time", "sink", "value"])


# --- decoding, JSON-only extraction -------------------------------------------------


def _json_flags(records: DataFrame) -> DataFrame:
    """Record identity, ``accepted`` (text starts with a JSON object) and the tag array of accepted records.

    Both are computed before any shuffle, so only a flag and a few short
    strings per record travel, never the post text. The tags of rejected
    records, usually the most, are null: they are neither searched nor moved.
    """
    text = decode_text("value")
    flagged = records.select("topic", "partition", "offset", "value", json_object_flag(text).alias("accepted"))
    return flagged.select("topic", "partition", "offset", "accepted", F.when(F.col("accepted"), hashtags(text)).alias("tags"))


def json_hashtags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hashtags of JSON-object tweets only, scanned over the raw text.

    Records whose text is not a JSON object go, by partition and offset, to
    the reject table ``out_dir/rejects`` (their text stays in the landed
    records); the tags of accepted records go to ``out_dir/tags``, which is
    returned. The JSON check runs once: the flags are held only while both
    tables are written.
    """
    base = out_dir or run_dir(spark, "json_hashtags")
    flagged = R.distinct_records(_json_flags(load_records(spark, data_dir))).persist()
    try:
        write_table(flagged.where(~F.col("accepted")).select("partition", "offset"), f"{base}/rejects")
        tags = R.tag_occurrences(flagged.where(F.col("accepted")), keep=["partition", "offset"])
        write_table(tags.select("partition", "offset", "pos", "hashtag"), f"{base}/tags")
    finally:
        flagged.unpersist()
    return read_table(spark, f"{base}/tags", ["partition", "offset", "pos", "hashtag"])


def json_tweet_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts sent as JSON objects, as a typed table with the hashtags of their text field alone.

    The table goes to ``out_dir/tweets`` and is returned; records that don't
    start with a JSON object go, by partition and offset, to ``out_dir/rejects``.
    """
    base = out_dir or run_dir(spark, "json_tweet_table")
    posts = load_records(spark, data_dir).select("topic", "partition", "offset", decode_text("value").alias("text"))
    # Fields are taken before the shuffle: most records are rejects, whose text then stays behind.
    tweets = R.distinct_records(with_tweet_fields(posts)).withColumn("hashtags", hashtags("text")).persist()
    columns = ["partition", "offset", "tweet_id", "created_at", "screen_name", "lang", "text", "hashtags"]
    try:
        write_table(tweets.where(~F.col("accepted")).select("partition", "offset"), f"{base}/rejects")
        write_table(tweets.where("accepted").select(*columns), f"{base}/tweets")
    finally:
        tweets.unpersist()
    return read_table(spark, f"{base}/tweets", columns)


def json_hashtag_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per batch: records rejected as non-JSON and the report of the accepted ones.

    Rejected records go to ``out_dir/rejects`` with batch, partition and
    offset; the per-batch result to ``out_dir/report``, which is returned.
    """
    base = out_dir or run_dir(spark, "json_hashtag_report")
    log = load_log(spark, data_dir)
    spine = B.batches(log)
    flags = _json_flags(load_records(spark, data_dir))
    flagged = B.batch_records(flags, log, payload=["accepted", "tags"]).persist()
    try:
        write_table(
            flagged.where(~F.col("accepted")).select("batch_id", "partition", "offset"),
            f"{base}/rejects",
        )
        rejected = flagged.groupBy("batch_id").agg(F.count(F.when(~F.col("accepted"), 1)).alias("rejected"))
        occ = R.tag_occurrences(flagged.where(F.col("accepted")).select("batch_id", "batch_time", "tags"))
        report = replay.batch_reports(H.tag_counts(occ, ["batch_id", "batch_time"]), spine)
        result = (
            report.join(rejected, "batch_id", "left")
            .fillna({"rejected": 0})
            .select("batch_id", "rejected", "report")
        )
        write_table(result, f"{base}/report")
    finally:
        flagged.unpersist()
    return read_table(spark, f"{base}/report", ["batch_id", "rejected", "report"])


# --- time windows ------------------------------------------------------------------


def sliding_hashtag_counts(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    """Per batch and tag: uses over the batches of the last ``window_seconds``."""
    _, spine, recs = _batch_inputs(spark, data_dir)
    counts = replay.batch_tag_counts(recs)
    return sliding_sums(counts, spine, window_seconds, ["hashtag"]).select(
        "batch_id", "batch_time", "hashtag", "n"
    )


def timestamp_window_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, report and running total per 10-second slot of the producer time.

    For stored records without an offset log: records with a producer time
    are cut into slots by that time, every slot from the first to the last
    is reported (empty ones too), and the total runs over slots in order.
    Slots and tags are taken before any shuffle, and all outputs come from one
    stored slot-by-tag aggregate, so the records are read once.
    """
    timed = load_records(spark, data_dir).where(F.col("timestampType") != -1)
    slotted = timed.select(
        "topic",
        "partition",
        "offset",
        slot_of("timestamp", BATCH_SECONDS).alias("slot"),
        hashtags(decode_text("value")).alias("tags"),
    )
    rows = R.distinct_records(slotted).select("slot", F.posexplode_outer("tags").alias("pos", "hashtag"))
    stats = rows.groupBy("slot", "hashtag").agg(
        F.count("hashtag").alias("n"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("records"),
    )
    path = run_dir(spark, "timestamp_slots")
    write_table(stats, path)
    stats = read_table(spark, path)
    spine = slot_spine(stats.select("slot"))
    per_slot = stats.groupBy("slot").agg(F.sum("records").cast("long").alias("n"))
    counts = spine.join(per_slot, "slot", "left").fillna({"n": 0})
    report = H.reports(stats.where(F.col("hashtag").isNotNull()).select("slot", "hashtag", "n"), "slot")
    out = totals.running_sum(counts, "slot", "n", "total").join(report, "slot", "left")
    return out.select(
        slot_start("slot", BATCH_SECONDS).alias("batch_start"),
        "n",
        F.coalesce(F.col("report"), F.lit("")).alias("report"),
        "total",
    )


# --- landing ---------------------------------------------------------------------------


def record_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, de-duplicated, decoded records with their batch and a status.

    Rows with status ``ok`` go to ``out_dir/table=clean``, the others to
    ``out_dir/table=quarantine``, both keyed by record; a rerun on the same input
    adds nothing to either.
    """
    rows = ingest(load_records(spark, data_dir), load_log(spark, data_dir))
    base = out_dir or run_dir(spark, "record_ingest")
    write_ingest(rows, base)
    return read_ingested(spark, base, CLEAN).unionByName(read_ingested(spark, base, QUARANTINE))


def record_table_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all landed records into a table keyed by record identity, in one pass."""
    table = table_dir or run_dir(spark, "record_table")
    merge_landing(spark, table, load_records(spark, data_dir))
    return read_merged(spark, table)


def resume_after_stop(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Second run of the ledger after a stop: batches after the stop only.

    The first run processes batches up to the last one before the trigger
    times jump and saves its ledger; the second resumes from that saved
    state and returns only its own rows.
    """
    records, log = load_records(spark, data_dir), load_log(spark, data_dir)
    stop = stop_batch(log).collect()[0]["batch_id"]
    path = ledger_dir or run_dir(spark, "ledger")
    ledger.advance(spark, records, log, path, until_batch=stop)
    return ledger.advance(spark, records, log, path)


def backlog_replay(
    spark: SparkSession,
    data_dir: str,
    input_brokers: str | None = None,
    group_id: str | None = None,
    brokers: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Every outage's backlog replayed in 10-second intervals, as if the job had never stopped.

    The offset log tells which offsets the restarted job read at once. They are
    read again as a bounded batch: from Kafka (``input_brokers``, consumer group
    ``group_id``) or from the landed records. Each interval's report is sent as
    one message to the report topic, to ``brokers`` if given, and always to a
    message folder. ``repair_outage`` takes the offsets and times as arguments.
    """
    log, landed = load_log(spark, data_dir), load_records(spark, data_dir)
    first = {r.partition: r.start for r in B.topic_ranges(log).groupBy("partition").agg(F.min("from_offset").alias("start")).collect()}
    path = out_dir or run_dir(spark, "backlog_messages")
    result = backlog.no_intervals(spark)
    for stop in backlog.outages(log):
        earlier = within_offsets(landed, {p: first[p] for p in stop.starts}, stop.starts).select(*RECORD_KEY).distinct().count()
        result = repair_outage(spark, landed, stop, earlier, path, input_brokers, group_id, brokers)
    return result


def repair_outage(
    spark: SparkSession,
    landed: DataFrame | None,
    stop: backlog.Outage,
    total_before: int,
    out_dir: str,
    input_brokers: str | None = None,
    group_id: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Replay one outage and send its reports; returns all intervals in ``out_dir``, earlier outages' too."""
    if input_brokers:
        records = read_kafka_range(spark, input_brokers, stop.starts, stop.ends, group_id=group_id)
    else:
        records = within_offsets(landed, stop.starts, stop.ends)
    return backlog.send_intervals(backlog.interval_results(records, stop.stopped, stop.restarted, total_before), out_dir, brokers)


# --- stream jobs over landed files ------------------------------------------------------


# Landed files that one micro-batch reads at most, so that a first run over a long history is cut up.
MAX_FILES = 64
MAX_BYTES = 256 << 20  # of files in a micro-batch of the running counts, whose tasks hold its keys in memory


def _record_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = MAX_FILES) -> DataFrame:
    """A landed table as a stream, whether it is one file or a folder of part files.

    A stream takes a single file only by a pattern, so the last letter is one.
    Without ``max_files``, the size of the files bounds a micro-batch.
    """
    max_bytes = None if max_files else MAX_BYTES
    return stream_records(spark, f"{data_dir}/{table}.parque[t]", max_files_per_trigger=max_files, max_bytes_per_trigger=max_bytes)


def _tweet_stream(spark: SparkSession, data_dir: str, max_files: int | None = MAX_FILES) -> DataFrame:
    return _record_stream(spark, data_dir, "tweet_records", max_files)


def live_hashtag_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Run the standing job over the landed tweet records until they are read.

    Returns the messages it produced: per batch a console line, a report,
    and the running total when the batch read records.
    """
    base = work_dir or run_dir(spark, "live_hashtag_job")
    job = LiveJob(checkpoint=f"{base}/checkpoint", output=f"{base}/messages", heartbeat=False)
    job.start(_tweet_stream(spark, data_dir, max_files), available_now=True).awaitTermination()
    return read_messages(spark, job.output)


def resettable_live_job(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """The standing job with the reset topic enabled, over landed tweets and resets."""
    base = work_dir or run_dir(spark, "resettable_live_job")
    job = LiveJob(
        checkpoint=f"{base}/checkpoint",
        output=f"{base}/messages",
        reset_topic=RESET_TOPIC,
        heartbeat=False,
    )
    stream = _tweet_stream(spark, data_dir, max_files).unionByName(
        _record_stream(spark, data_dir, "reset_records", max_files)
    )
    job.start(stream, available_now=True).awaitTermination()
    return read_messages(spark, job.output)


def _run_changelog(spark: SparkSession, aggregate: DataFrame, name: str, work_dir: str | None) -> str:
    base = work_dir or run_dir(spark, name)
    out = f"{base}/changes"
    stateful.start_changelog(aggregate, f"{base}/checkpoint", out, available_now=True).awaitTermination()
    return out


def live_tweet_total(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running count of tweet records kept in stream state; its final value."""
    agg = stateful.tweet_total(stateful.distinct_stream(_tweet_stream(spark, data_dir, max_files), tags=False))
    out = _run_changelog(spark, agg, "live_tweet_total", work_dir)
    return stateful.latest(spark, out, [], ["total"])


def live_hashtag_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running count of every hashtag kept in stream state; final values."""
    # Records that cannot carry a tag never enter the de-duplication state.
    agg = stateful.hashtag_totals(stateful.distinct_stream(R.may_have_tags(_tweet_stream(spark, data_dir, max_files))))
    out = _run_changelog(spark, agg, "live_hashtag_totals", work_dir)
    return stateful.latest(spark, out, ["hashtag"], ["n"])


def event_time_hashtag_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hashtag uses per 10-second producer-time window, late records included."""
    agg = stateful.event_time_counts(
        stateful.distinct_stream(R.may_have_tags(_tweet_stream(spark, data_dir, max_files)))
    )
    out = _run_changelog(spark, agg, "event_time_hashtag_counts", work_dir)
    return stateful.latest(spark, out, ["window_start", "hashtag"], ["n"])


def landed_offset_ranges(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The offsets that have landed, as ranges without holes, with the repeated deliveries in each."""
    updates = offset_ranges.range_updates(_tweet_stream(spark, data_dir, max_files))
    out = _run_changelog(spark, updates, "landed_offset_ranges", work_dir)
    blocks = stateful.latest(spark, out, ["topic", "partition", "block"], ["firsts", "lasts", "repeats"])
    return offset_ranges.joined_ranges(blocks)


# --- tag quality and novelty ---------------------------------------------------------------


def hashtag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags written in more than one letter case, with each spelling's uses.

    Counts keep case, so '#GlowMarket' and '#glowmarket' rank separately;
    this report shows which tags are split that way and by how much.
    One row per spelling of a tag whose lower-case form has two or more
    spellings. Groups are the spellings of one tag, so even the hottest
    tag's group holds a handful of rows.
    """
    tags = R.distinct_records(R.tag_arrays(R.may_have_tags(load_records(spark, data_dir))))
    counts = H.tag_counts(R.tag_occurrences(tags, keep=[]), [])
    folded = counts.withColumn("folded", F.lower("hashtag"))
    spellings = folded.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        folded.join(spellings, "folded")
        .where(F.col("spellings") > 1)
        .select("folded", "hashtag", "n", "spellings")
    )


def new_hashtags_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the tags used for the first time in the stream, and how many.

    A tag's first batch is the smallest batch id it occurs in; every batch
    is listed, with 0 when it brought no new tag.
    """
    _, spine, recs = _batch_inputs(spark, data_dir)
    first = replay.batch_tag_counts(recs).groupBy("hashtag").agg(F.min("batch_id").alias("batch_id"))
    per_batch = first.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_tags"))
    return B.with_spine(per_batch, spine, {"new_tags": 0}).select("batch_id", "batch_time", "new_tags")


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's first batch: id and trigger time of the earliest batch using it."""
    _, _, recs = _batch_inputs(spark, data_dir)
    counts = replay.batch_tag_counts(recs)
    return counts.groupBy("hashtag").agg(
        F.min("batch_id").alias("batch_id"),
        F.min_by("batch_time", "batch_id").alias("batch_time"),
    )


def account_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer account (record key as text, null for keyless records).

    ``records``: distinct records of the account; ``tagged``: those with a
    tag; ``uses``: tag occurrences. One account may send a tenth of all
    records; the aggregate is pre-combined in every map task, so it
    shuffles one partial row per task for it.
    """
    # Only the number of tags per record travels through the shuffle.
    recs = R.distinct_records(
        load_records(spark, data_dir).select(
            "topic", "partition", "offset", "key", F.size(hashtags(decode_text("value"))).alias("k")
        )
    )
    return recs.groupBy(decode_text("key").alias("account")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("k") > 0, 1)).alias("tagged"),
        F.sum("k").cast("long").alias("uses"),
    )


def hourly_hashtag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of batch time and tag: uses, and the number of batches using it.

    Hours are cut on epoch time, so the result does not depend on the
    session time zone.
    """
    _, _, recs = _batch_inputs(spark, data_dir)
    counts = replay.batch_tag_counts(recs).withColumn(
        "hour", slot_start_of("batch_time", 3600)
    )
    return counts.groupBy("hour", "hashtag").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("batches")
    )


def late_record_share(spark: SparkSession, data_dir: str, late_after: float = 20.0) -> DataFrame:
    """Per producer account: records, records with a producer time, and the late ones.

    A record is late when the batch that read it triggered more than
    ``late_after`` seconds after its producer time; ``late_share`` is late
    over timed records (null when none is timed). Keyless records form one
    group with a null account.
    """
    log = load_log(spark, data_dir)
    recs = B.batch_records(
        load_records(spark, data_dir), log, payload=["key", "timestamp", "timestampType"]
    )
    lag = audit.lag_seconds()
    per_account = recs.groupBy(decode_text("key").alias("account")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(lag).alias("timed"),
        F.count(F.when(lag > late_after, 1)).alias("late"),
    )
    return per_account.withColumn(
        "late_share", F.when(F.col("timed") > 0, F.col("late") / F.col("timed"))
    )


def hashtag_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising tags: per batch and tag used in it, recent uses against the hour before.

    ``recent``: the tag's uses in batches with time in (t - 60 s, t];
    ``baseline``: its uses in (t - 3660 s, t - 60 s]; ``score`` is
    ``recent / (baseline / 60 + 1)``, uses per minute now against the
    previous hour's rate, so a tag that jumps scores high and a steady one
    scores near 1 times its rate. Both sums are range-framed windows over
    the tag's own batch rows (at most one per batch), so even the hottest
    tag's window holds no more rows than there are batches.
    """
    _, _, recs = _batch_inputs(spark, data_dir)
    counts = replay.batch_tag_counts(recs).withColumn("_t", F.unix_micros("batch_time"))
    minute, hour = 60_000_000, 3_600_000_000
    by_time = Window.partitionBy("hashtag").orderBy("_t")
    recent = F.sum("n").over(by_time.rangeBetween(-(minute - 1), 0))
    baseline = F.sum("n").over(by_time.rangeBetween(-(minute + hour - 1), -minute))
    scored = counts.select(
        "batch_id",
        "batch_time",
        "hashtag",
        recent.cast("long").alias("recent"),
        F.coalesce(baseline, F.lit(0)).cast("long").alias("baseline"),
    )
    return scored.withColumn("score", F.col("recent") / (F.col("baseline") / F.lit(60.0) + F.lit(1.0)))


# --- hashtags in context ---------------------------------------------------------------------


def _tag_sets(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    """Distinct tagged records with the sorted set of their tags and further columns."""
    found = load_records(spark, data_dir)
    tags = F.array_sort(F.array_distinct(hashtags(decode_text("value")))).alias("tags")
    return R.distinct_records(R.may_have_tags(found).select(*RECORD_KEY, tags, *columns))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of tags used in the same record: records with both, and their share of those with either.

    A record's pairs are made one first tag at a time, so a record with very
    many tags never holds all its pairs at once. Pairs and tags are counted
    before they are shuffled.
    """
    sets = _tag_sets(spark, data_dir)
    firsts = sets.select("tags", F.posexplode("tags").alias("at", "hashtag"))
    pairs = firsts.select("hashtag", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("other"))
    pairs = pairs.groupBy("hashtag", "other").agg(F.count(F.lit(1)).alias("tweets"))
    uses = sets.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("uses"))
    others = uses.select(F.col("hashtag").alias("other"), F.col("uses").alias("other_uses"))
    either = F.col("uses") + F.col("other_uses") - F.col("tweets")
    return pairs.join(uses, "hashtag").join(others, "other").select(
        "hashtag", "other", "tweets", (F.col("tweets") / either).alias("overlap")
    )


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: records using it, known accounts among them, and the account with most of them.

    Records are counted per tag and account first, so a tag that a tenth of all
    records use sends one row per account and task. Records without a key count
    in ``tweets`` only; ties go to the account that comes first.
    """
    sets = _tag_sets(spark, data_dir, decode_text("key").alias("account"))
    by_account = sets.select("account", F.explode("tags").alias("hashtag")).groupBy("hashtag", "account").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.min(F.when(F.col("account").isNotNull(), F.struct((-F.col("n")).alias("less"), "account")))
    reach = by_account.groupBy("hashtag").agg(
        F.sum("n").alias("tweets"), F.count("account").alias("accounts"), busiest.alias("top")
    )
    return reach.select(
        "hashtag", "tweets", "accounts", F.col("top.account").alias("top_account"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_tweets")
    )


def latest_tweets_per_hashtag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most recently read records of each tag, with their text.

    Records are ranked by their keys alone, and each task sends at most ``k``
    rows of a tag. The texts are fetched afterwards, for the winners only.
    """
    landed = R.may_have_tags(load_records(spark, data_dir))
    tags = F.array_distinct(hashtags(decode_text("value"))).alias("tags")
    recs = B.batch_records(landed.select(*RECORD_KEY, "timestamp", tags), load_log(spark, data_dir), payload=["timestamp", "tags"])
    uses = recs.select(*RECORD_KEY, "batch_id", "timestamp", F.explode("tags").alias("hashtag"))
    newest = Window.partitionBy("hashtag").orderBy(F.desc("batch_id"), F.desc("timestamp"), "partition", F.desc("offset"))
    winners = uses.withColumn("pos", F.row_number().over(newest)).where(F.col("pos") <= k).drop("timestamp")
    # Written first, so that the fetch below is planned from the winners' real size.
    path = run_dir(spark, "latest_tweets")
    write_table(winners, path)
    winners = read_table(spark, path)
    wanted = landed.join(winners.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi")
    texts = R.distinct_records(wanted.select(*RECORD_KEY, decode_text("value").alias("text")))
    return winners.join(texts, RECORD_KEY).select("hashtag", "pos", "batch_id", "partition", "offset", "text")


def distinct_hashtags_by_range(
    spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (10, 60, 1440), store_dir: str | None = None
) -> DataFrame:
    """Estimated distinct tags in the last ``lengths`` minutes, every ten minutes.

    Each batch's tags are kept as one sketch of bounded size; a rerun of a batch
    replaces its sketch. The ranges are answered from the sketches alone.
    """
    _, spine, recs = _batch_inputs(spark, data_dir)
    path = store_dir or run_dir(spark, "tag_sketches")
    write_batch_blocks(batch_sketches(R.tag_occurrences(recs.select("batch_id", "tags")), spine), path)
    return distinct_in_ranges(read_batch_blocks(spark, path, ["batch_id", "batch_time", "sketch"]), lengths)
