"""Output writers.

Message payloads share one schema, ``(topic, key, value)``, whether they go
to Kafka or to files.

File outputs are append-only: every write adds a run of rows tagged with
a time-ordered run id and never removes files. Readers resolve the newest
run per batch (or per table), so rerunning a batch replaces its output as
seen by readers, retries are idempotent, and a failed write (which Spark
never commits) is invisible. Old runs stay on disk until the owner of the
folder compacts it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.operators.joins import within_spans
from tagstream.sources.records import KAFKA_CONNECTOR_HINT, KafkaUnavailable, kafka_format_missing

# Column holding the run id of each stored row.
RUN = "_run"

# Producer settings of the output topics: idempotent, fully acknowledged,
# retried, snappy-compressed and lightly batched.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.retries": "2147483647",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
}


# Kafka's own default for the largest request of a producer, in bytes.
MAX_REQUEST_SIZE = 1_048_576


def kafka_sink_options(brokers: str, max_request_size: int = MAX_REQUEST_SIZE) -> dict[str, str]:
    """Options of Spark's Kafka writer for the output topics."""
    return {
        "kafka.bootstrap.servers": brokers,
        "kafka.max.request.size": str(max_request_size),
        **KAFKA_PRODUCER_OPTIONS,
    }


def as_messages(df: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Null-key messages for ``topic`` with ``value`` as the payload."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col(value).cast("string").alias("value"),
    )


MESSAGE_COLUMNS = ["batch_id", "topic", "key", "value"]


def batch_messages(df: DataFrame, topic: str, value: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-batch null-key messages ``(batch_id, topic, key, value)`` for ``topic``.

    Columns named in ``keep`` are stored with the messages but never sent.
    """
    return df.select(
        "batch_id",
        *keep,
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col(value).cast("string").alias("value"),
    )


def deliver(messages: DataFrame, out_dir: str, brokers: str | None = None) -> DataFrame:
    """Put per-batch messages in a folder, send them to Kafka if given, and return them.

    What is sent and returned is read from the folder, so the messages are
    computed once. A batch delivered again replaces its earlier messages for
    readers of the folder. Kafka delivery is at least once: a retried write
    can repeat a message.
    """
    write_batch_blocks(messages, out_dir)
    sent = read_batch_blocks(messages.sparkSession, out_dir, messages.columns)
    if brokers:
        write_kafka(sent.select("topic", "key", "value"), brokers)
    return sent


def print_in_order(df: DataFrame, line: str, order: str = "batch_id") -> None:
    """Print one column of ``df`` on the driver console, in ``order``.

    Rows stream to the driver one partition at a time, never all at once.
    """
    for row in df.select(order, line).orderBy(order).toLocalIterator():
        print(row[line], flush=True)


def within_request_size(messages: DataFrame, max_request_size: int) -> DataFrame:
    """The messages, failing with a clear error on a value the producer may not send."""
    size = F.octet_length("value")
    text = F.format_string("a message of %d bytes to %s is over the maximum request size of %d", size, "topic", F.lit(max_request_size))
    checked = F.when(F.coalesce(size, F.lit(0)) <= max_request_size, F.col("value")).otherwise(F.raise_error(text))
    return messages.withColumn("value", checked)


def write_kafka(messages: DataFrame, brokers: str, max_request_size: int = MAX_REQUEST_SIZE) -> None:
    """Send ``(topic, key, value)`` rows; a failed delivery fails the write.

    A report is one message and is never shortened: where a backlog makes one
    larger than ``max_request_size``, raise that and the topic's own limit.
    """
    try:
        rows = within_request_size(messages, max_request_size).write.format("kafka")
        rows.options(**kafka_sink_options(brokers, max_request_size)).save()
    except Exception as error:
        if kafka_format_missing(error):
            raise KafkaUnavailable(KAFKA_CONNECTOR_HINT) from error
        raise


def new_run_id() -> str:
    """Identifier of one write: ordered by time, unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _append(df: DataFrame, path: str, partition_by: list[str]) -> str:
    run = new_run_id()
    writer = df.withColumn(RUN, F.lit(run)).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return run


def _newest_per(rows: DataFrame, key: list[str]) -> DataFrame:
    newest = rows.groupBy(*key).agg(F.max(RUN).alias("_newest"))
    return rows.join(newest, key).where(F.col(RUN) == F.col("_newest")).drop("_newest")


def write_by_batch(df: DataFrame, path: str) -> str:
    """Append one run of rows under ``path/batch_id=N``; returns the run id.

    For a stream job that writes one micro-batch at a time. Readers take,
    per batch, the rows of the newest run, so a retried batch replaces its
    earlier rows without anything being deleted.
    """
    return _append(df, path, ["batch_id"])


def read_by_batch(spark, path: str, columns: list[str]) -> DataFrame:
    """Rows written by ``write_by_batch``: per batch, those of the newest run.

    Only the replaced runs are looked up, and those are few, so the rows of a
    large batch stay spread over the tasks that read them.
    """
    rows = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    runs = rows.groupBy("batch_id").agg(F.array_sort(F.collect_set(RUN)).alias("runs"))
    replaced = runs.where(F.size("runs") > 1).select("batch_id", F.explode(F.expr("slice(runs, 1, size(runs) - 1)")).alias(RUN))
    return rows.join(F.broadcast(replaced), ["batch_id", RUN], "left_anti").select(*columns)


BATCHES_PER_BLOCK = 1024


def write_batch_blocks(df: DataFrame, path: str, block: int = BATCHES_PER_BLOCK) -> str:
    """Append one run of rows keyed by ``batch_id``, in folders of ``block`` batches.

    For replay jobs that write thousands of batches at once: a day of
    10-second batches is 8,640 batches, which one folder per batch would
    turn into 8,640 tiny files. A folder with much data is written by
    several tasks. Readers take, per batch, the rows of the
    newest run that wrote it, so rerunning some batches replaces exactly
    their rows.
    """
    blocks = df.withColumn("batch_block", F.floor(F.col("batch_id") / F.lit(block)).cast("long"))
    return _append(blocks.hint("rebalance", F.col("batch_block")), path, ["batch_block"])


def read_batch_blocks(spark, path: str, columns: list[str]) -> DataFrame:
    """Rows written by ``write_batch_blocks``: per batch, those of the newest run."""
    return _newest_per(spark.read.parquet(path), ["batch_id"]).select(*columns)


def write_table(df: DataFrame, path: str) -> str:
    """Append a whole new version of a table; returns its run id.

    The data files are committed first, then a one-row mark under
    ``path/_runs``; readers see the newest marked version, so a rerun on the
    same input reads back the same table, an empty version is possible, and
    a version whose write failed is never seen.
    """
    run = _append(df, path, [])
    spark = df.sparkSession
    spark.createDataFrame([(run,)], f"{RUN} string").write.mode("append").parquet(f"{path}/_runs")
    return run


def read_table(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """The newest version of a table written by ``write_table``."""
    newest = spark.read.parquet(f"{path}/_runs").agg(F.max(RUN)).scalar()
    rows = spark.read.parquet(path).where(F.col(RUN) == newest).drop(RUN)
    return rows.select(*columns) if columns else rows


def compact_batch_blocks(spark, path: str, new_path: str, columns: list[str]) -> None:
    """Write only the newest rows of a ``write_batch_blocks`` table to ``new_path``.

    The source stays as it is; readers can switch to the compact copy,
    which holds one run per batch. ``new_path`` must not exist yet.
    """
    rows = read_batch_blocks(spark, path, columns)
    blocks = rows.withColumn("batch_block", F.floor(F.col("batch_id") / F.lit(BATCHES_PER_BLOCK)).cast("long"))
    (
        blocks.withColumn(RUN, F.lit(new_run_id()))
        .hint("rebalance", F.col("batch_block"))
        .write.partitionBy("batch_block")
        .parquet(new_path)
    )


def compact_table(spark, path: str, new_path: str) -> None:
    """Write only the newest version of a ``write_table`` table to ``new_path``."""
    write_table(read_table(spark, path), new_path)


def append_new_keys(df: DataFrame, path: str, key: list[str], partition_by: list[str]) -> None:
    """Append the rows of ``df`` whose ``key`` the table at ``path`` does not hold.

    The table is partitioned by ``partition_by``, a coarsening of the key that
    ends in a block number. Only the blocks between the first and last that
    ``df`` touches in each group are read, so the cost follows the new rows,
    not the table. Stored rows are never rewritten: writing the same rows
    again adds nothing.
    """
    spark = df.sparkSession
    try:
        stored = spark.read.schema(df.schema).parquet(path)
    except AnalysisException:
        stored = None
    if stored is not None:
        *groups, block = partition_by
        held = stored.where(within_spans(df, groups, block, block, block)).select(*key)
        df = df.join(held, key, "left_anti")
    df.hint("rebalance", *map(F.col, partition_by)).write.mode("append").partitionBy(*partition_by).parquet(path)


def print_lines(lines: Iterable[str]) -> None:
    """Console output of the job: one status line per batch."""
    for line in lines:
        print(line, flush=True)
