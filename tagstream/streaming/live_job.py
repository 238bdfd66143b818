"""The standing hashtag job.

Every micro-batch (10 seconds of processing time by default) produces three
outputs from the same records, in this order:

1. a console line with the batch's tweet count, idle batches included;
2. the ranked hashtag report, one null-key message to the report topic,
   '' when the batch has no tag;
3. the running tweet total, one null-key message to the count topic, only
   when the batch read records (so the total changed).

All three come from one streaming query, so they describe the same records:
``foreachBatch`` receives the batch once, persists its tag arrays and runs
the shared DataFrame transforms on it. The running total lives in a ledger
inside the query checkpoint, one row per batch id: batch ``b`` reads row
``b-1`` and writes row ``b``; a batch retried after a crash writes the
same total again and the newest row wins, so it counts once, and a
restart resumes offsets and total together.

With ``reset_topic`` set, any record on that topic zeroes the total before
the batch's tweets are added.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagstream.functions.text import (
    COUNT_MESSAGE,
    COUNT_TOPIC,
    INPUT_TOPIC,
    REPORT_TOPIC,
    decode_text,
    hashtags,
)
from tagstream.operators.hashtags import reports, tag_counts
from tagstream.operators.records import tag_occurrences
from tagstream.sinks.writers import MAX_REQUEST_SIZE, RUN, print_lines, read_by_batch, write_by_batch, write_kafka
from tagstream.streaming.offset_ranges import first_deliveries
from tagstream.sources.records import RECORD_KEY, stream_kafka

CONSOLE = "console"
MESSAGE_COLUMNS = ["batch_id", "sink", "value"]
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("reset", T.BooleanType()),
        T.StructField("total", T.LongType()),
    ]
)
_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("sink", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


@dataclass
class LiveJob:
    """Settings of one standing job; ``checkpoint`` must be a shared folder.

    ``brokers`` set: reports and totals go to Kafka, in messages of at most
    ``max_request_size`` bytes. ``output`` set: they are
    also appended to ``output/batch_id=N`` (a retried batch's newest rows win). ``console``
    prints the status line on the driver.
    """

    checkpoint: str
    brokers: str | None = None
    input_topic: str = INPUT_TOPIC
    interval: str = "10 seconds"
    report_topic: str = REPORT_TOPIC
    count_topic: str = COUNT_TOPIC
    reset_topic: str | None = None
    output: str | None = None
    console: bool = True
    heartbeat: bool = True
    max_request_size: int = MAX_REQUEST_SIZE
    # Last ledger row this process wrote, as (batch_id, total); saves reading
    # the ledger back on every batch. A restart starts empty and reads it.
    _last: tuple[int, int] | None = field(default=None, init=False, repr=False)

    @property
    def ledger(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/ledger"

    # -- running total ---------------------------------------------------

    def previous_total(self, spark: SparkSession, batch_id: int) -> int:
        """Total after batch ``batch_id - 1`` (0 before the first batch)."""
        if batch_id <= 0:
            return 0
        if self._last is not None and self._last[0] == batch_id - 1:
            return self._last[1]
        try:
            row = (
                spark.read.parquet(f"{self.ledger}/batch_id={batch_id - 1}")
                .orderBy(F.col(RUN).desc())
                .limit(1)
                .collect()
            )
        except AnalysisException:
            row = []
        if row:
            return int(row[0]["total"])
        try:
            before = read_by_batch(spark, self.ledger, ["batch_id", "total"]).where(
                F.col("batch_id") < batch_id
            )
            last = before.orderBy(F.col("batch_id").desc()).limit(1).collect()
        except AnalysisException:
            last = []
        return int(last[0]["total"]) if last else 0

    # -- one micro-batch -------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Count, report and total for one micro-batch (``foreachBatch`` body).

        ``batch`` has the topic and the ``tags`` of each record.
        """
        spark = batch.sparkSession
        is_tweet = F.col("topic") == self.input_topic
        topics = [self.input_topic] + ([self.reset_topic] if self.reset_topic else [])
        # One pass over the batch, for tweets and reset records alike.
        rows = (
            batch.where(F.col("topic").isin(topics))
            .select(is_tweet.alias("_tweet"), "tags")
            .persist()
        )
        try:
            seen = rows.agg(
                F.count(F.when(F.col("_tweet"), 1)).alias("n"),
                F.count(F.when(~F.col("_tweet"), 1)).alias("resets"),
            ).first()
            n, reset = int(seen["n"]), int(seen["resets"]) > 0
            total = (0 if reset else self.previous_total(spark, batch_id)) + n
            tags = rows.where(F.col("_tweet")).select("tags")

            report = reports(tag_counts(tag_occurrences(tags, keep=[]), []), []).select(
                F.lit(batch_id).cast("long").alias("batch_id"),
                F.lit(self.report_topic).alias("sink"),
                F.coalesce(F.col("report"), F.lit("")).alias("value"),
            )
            line = COUNT_MESSAGE % n
            fixed = [(batch_id, CONSOLE, line)]
            if n > 0:
                fixed.append((batch_id, self.count_topic, str(total)))
            messages = spark.createDataFrame(fixed, _MESSAGE_SCHEMA).unionByName(report)
            # One row per batch: deterministic given the previous row, so a
            # retried batch rewrites the same values.
            ledger_row = spark.createDataFrame([(batch_id, n, reset, total)], LEDGER_SCHEMA)
            write_by_batch(ledger_row.coalesce(1), self.ledger)
            self._last = (batch_id, total)
            self.publish(messages, line)
        finally:
            rows.unpersist()

    def publish(self, messages: DataFrame, line: str) -> None:
        """Deliver one batch's messages: console, files, Kafka. Failures fail the batch."""
        if self.console:
            print_lines([line])
        if self.output:
            write_by_batch(messages.coalesce(1), self.output)
        if self.brokers:
            write_kafka(
                messages.where(F.col("sink") != CONSOLE).select(
                    F.col("sink").alias("topic"), F.lit(None).cast("string").alias("key"), "value"
                ),
                self.brokers,
                self.max_request_size,
            )

    # -- query -----------------------------------------------------------

    def start(self, records: DataFrame, available_now: bool = False, dedupe: bool = True) -> StreamingQuery:
        """Start the query over a stream of records with ``RECORD_SCHEMA``.

        ``dedupe`` drops repeated deliveries of one (topic, partition,
        offset) across batches; its state holds the ranges of offsets read. A
        Kafka source (one delivery per offset) does not need it. The
        heartbeat forces a batch on idle triggers and is only used with
        the processing-time trigger.
        """
        # Tags are taken before records are told apart, so no post text is shuffled.
        tags = F.when(F.col("topic") == self.input_topic, hashtags(decode_text("value")))
        stream = records.select(*RECORD_KEY, tags.alias("tags"))
        if dedupe:
            stream = first_deliveries(stream)
        if self.heartbeat and not available_now:
            ticks = (
                records.sparkSession.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", "1")
                .load()
                .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema.fields])
            )
            stream = stream.unionByName(ticks)
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", self.checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=self.interval)
        return writer.start()


def start_live_job(
    spark: SparkSession,
    checkpoint: str,
    brokers: str = "127.0.0.1:9092",
    input_topic: str = INPUT_TOPIC,
    interval: str = "10 seconds",
    report_topic: str = REPORT_TOPIC,
    count_topic: str = COUNT_TOPIC,
    reset_topic: str | None = None,
    max_offsets_per_trigger: int | None = None,
    output_brokers: str | None = None,
    group_id: str | None = None,
    max_request_size: int = MAX_REQUEST_SIZE,
) -> StreamingQuery:
    """Run the standing job against Kafka (needs Spark's Kafka connector).

    Reads ``input_topic`` (and ``reset_topic`` if given) from the earliest
    offset, and publishes to the two output topics every ``interval``, on
    ``output_brokers`` where they differ from the input's.
    ``max_offsets_per_trigger`` bounds a batch, so the first batch after a
    long stop does not read the whole backlog at once.
    """
    topics = [input_topic] + ([reset_topic] if reset_topic else [])
    job = LiveJob(
        checkpoint=checkpoint,
        brokers=output_brokers or brokers,
        input_topic=input_topic,
        interval=interval,
        report_topic=report_topic,
        count_topic=count_topic,
        reset_topic=reset_topic,
        max_request_size=max_request_size,
    )
    return job.start(stream_kafka(spark, brokers, topics, max_offsets_per_trigger, group_id), dedupe=False)


def read_messages(spark: SparkSession, output: str) -> DataFrame:
    """Messages a job wrote to files, ``(batch_id, sink, value)``."""
    return read_by_batch(spark, output, MESSAGE_COLUMNS)


def read_ledger(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The job's running-total ledger, one row per batch."""
    return read_by_batch(spark, f"{checkpoint.rstrip('/')}/ledger", ["batch_id", "n", "reset", "total"])
