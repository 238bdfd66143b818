"""Running counts kept in Structured Streaming state.

Each job is a streaming aggregation in update mode whose state lives in
the query checkpoint, so a stop and restart neither loses nor double
counts records. Updated rows are appended per micro-batch to a changelog
table (``batch_id=N`` folders; a retried batch's newest rows win); the
current value of a key is its row from the latest batch that updated it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagstream.functions.text import BATCH_SECONDS, decode_text, hashtags
from tagstream.sinks.writers import read_by_batch, write_by_batch
from tagstream.sources.records import RECORD_KEY


def distinct_stream(records: DataFrame, dedupe: bool = True, tags: bool = True) -> DataFrame:
    """Each record's identity, producer time and ``tags``; repeated deliveries dropped across batches.

    Tags are taken first, so no post text is shuffled; jobs that need none
    leave them out.
    """
    found = [hashtags(decode_text("value")).alias("tags")] if tags else []
    stream = records.select(*RECORD_KEY, "timestamp", "timestampType", *found)
    return stream.dropDuplicates(RECORD_KEY) if dedupe else stream


def tweet_total(records: DataFrame) -> DataFrame:
    """Running count of all records read: one global aggregate row."""
    return records.groupBy().agg(F.count(F.lit(1)).alias("total"))


def hashtag_totals(records: DataFrame) -> DataFrame:
    """Running count of every hashtag over all records of a ``distinct_stream``."""
    tags = records.select(F.explode_outer("tags").alias("hashtag"))
    return tags.where(F.col("hashtag").isNotNull()).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


def event_time_counts(
    records: DataFrame, seconds: int = BATCH_SECONDS, watermark: str | None = None
) -> DataFrame:
    """Hashtag uses per ``seconds`` window of the producer time, over a ``distinct_stream``.

    By default there is no watermark: a record hours late still updates its
    own window, so the state keeps every window (use the RocksDB state
    store for long runs). With ``watermark`` (for example ``"1 hour"``),
    windows that end more than that behind the latest producer time are
    evicted from state, which bounds it. A record later than that may still
    be emitted once in a fresh window that is evicted right away, so its
    window's count restarts: the unbounded default is the exact one.
    Records whose producer set no time are left out.
    """
    timed = records.where(F.col("timestampType") != -1)
    if watermark:
        timed = timed.withWatermark("timestamp", watermark)
    # Group by the window struct itself: it carries the event-time marker
    # that lets a watermark filter late rows and evict closed windows.
    tags = timed.select(
        F.window("timestamp", f"{seconds} seconds").alias("window"),
        F.explode_outer("tags").alias("hashtag"),
    ).where(F.col("hashtag").isNotNull())
    counts = tags.groupBy("window", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), "hashtag", "n")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_changelog(
    aggregate: DataFrame,
    checkpoint: str,
    output: str,
    available_now: bool = False,
    interval: str = "10 seconds",
    rocksdb: bool = True,
) -> StreamingQuery:
    """Run an aggregate in update mode, appending changed rows per batch to ``output``.

    ``rocksdb`` keeps the state in RocksDB on local disk (checkpointed to
    ``checkpoint``) instead of executor memory, so it may outgrow memory. The provider is recorded in the checkpoint at the first start.
    """
    if rocksdb:
        aggregate.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_by_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), output)

    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


ROWS_PER_TASK = 500_000


def latest(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every key: its row from the latest batch that changed it.

    The number of tasks follows the length of the log, so the keys that one task holds in memory stay bounded.
    """
    log = read_by_batch(spark, output, ["batch_id", *keys, *values])
    if not keys:
        return log.orderBy(F.col("batch_id").desc()).limit(1).select(*values)
    picked = [F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in values]
    tasks = math.ceil(spark.read.parquet(output).count() / ROWS_PER_TASK)
    return log.repartition(max(tasks, 1), *keys).groupBy(*keys).agg(*picked)
