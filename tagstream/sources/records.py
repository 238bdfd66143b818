"""Fixed schemas and readers for landed bus records and the offset log.

Records carry the column layout of a Kafka record, so the same transforms
work on a live ``format("kafka")`` stream and on landed Parquet files.
Nothing is inferred: readers apply the fixed schema and refuse files whose
own schema disagrees with it.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.functions.text import INPUT_TOPIC

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)

# Identity of a record on the bus.
RECORD_KEY = ["topic", "partition", "offset"]


class SchemaMismatch(ValueError):
    """A stored table does not have the fixed schema."""


class KafkaUnavailable(RuntimeError):
    """Spark's Kafka connector is not on the session's classpath."""


KAFKA_CONNECTOR_HINT = (
    "Spark's Kafka connector is not available; start Spark with the "
    "org.apache.spark:spark-sql-kafka-0-10 package matching its Spark and Scala versions, "
    "or read landed record files with stream_records"
)


def kafka_format_missing(error: Exception) -> bool:
    """True when ``error`` says the ``kafka`` data source is unknown."""
    text = str(error)
    return "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source: kafka" in text


def check_schema(found: T.StructType, expected: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless every expected column exists with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def _read_fixed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # The footer check is cheap (metadata only) and turns a silent cast or a
    # null column into an error before any task runs.
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed bus records (one row per delivered copy) with the fixed schema."""
    return _read_fixed(spark, path, RECORD_SCHEMA)


def read_batch_log(spark: SparkSession, path: str) -> DataFrame:
    """The micro-batch offset log: one row per batch, topic and partition."""
    return _read_fixed(spark, path, BATCH_LOG_SCHEMA)


def table_path(data_dir: str, table: str) -> str:
    """Location of one table in a folder of ``<table>.parquet`` files."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_records(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Landed record files as a stream, oldest file first, fixed schema.

    A micro-batch takes as many files as one of the two limits allows, at
    least one; only one limit may be given.
    ``file_glob`` picks one table out of a folder holding several. Files
    already landed are checked against the fixed schema first, so a
    mismatch fails at start rather than in the middle of a batch.
    """
    existing = spark.read
    if file_glob:
        existing = existing.option("pathGlobFilter", file_glob)
    try:
        found = existing.parquet(folder).schema
    except AnalysisException:
        found = None  # nothing landed yet
    if found is not None:
        check_schema(found, RECORD_SCHEMA, folder)
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def kafka_source_options(
    brokers: str, topics: list[str] | str = INPUT_TOPIC, group_id: str | None = None
) -> dict[str, str]:
    """Options of Spark's Kafka source for reading topics from their start.

    Streaming Kafka reads default to the latest offsets, so ``earliest`` is
    set explicitly; progress lives in the query checkpoint, not the group.
    Keys and values arrive as bytes and are decoded with column casts.
    """
    if isinstance(topics, str):
        topics = [topics]
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    return options


def stream_kafka(
    spark: SparkSession,
    brokers: str,
    topics: list[str] | str = INPUT_TOPIC,
    max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
) -> DataFrame:
    """Bus records straight from Kafka (needs Spark's Kafka connector).

    The Kafka source yields exactly ``RECORD_SCHEMA``.
    """
    reader = spark.readStream.format("kafka").options(**kafka_source_options(brokers, topics, group_id))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    try:
        stream = reader.load()
    except Exception as error:
        if kafka_format_missing(error):
            raise KafkaUnavailable(KAFKA_CONNECTOR_HINT) from error
        raise
    return stream.select(*RECORD_SCHEMA.fieldNames())


def kafka_range_options(
    brokers: str, starts: dict[int, int], ends: dict[int, int], topic: str = INPUT_TOPIC, group_id: str | None = None
) -> dict[str, str]:
    """Options of a bounded Kafka read: per partition, offsets from ``starts`` up to but not including ``ends``."""
    if starts.keys() != ends.keys():
        raise ValueError("every partition needs a start and an end offset")
    by_name = lambda offsets: json.dumps({topic: {str(p): offsets[p] for p in sorted(offsets)}})
    options = {
        "kafka.bootstrap.servers": brokers,
        "assign": json.dumps({topic: sorted(starts)}),
        "startingOffsets": by_name(starts),
        "endingOffsets": by_name(ends),
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    return options


def read_kafka_range(
    spark: SparkSession,
    brokers: str,
    starts: dict[int, int],
    ends: dict[int, int],
    topic: str = INPUT_TOPIC,
    group_id: str | None = None,
) -> DataFrame:
    """A fixed stretch of a topic as a batch (needs Spark's Kafka connector)."""
    options = kafka_range_options(brokers, starts, ends, topic, group_id)
    try:
        return spark.read.format("kafka").options(**options).load().select(*RECORD_SCHEMA.fieldNames())
    except Exception as error:
        if kafka_format_missing(error):
            raise KafkaUnavailable(KAFKA_CONNECTOR_HINT) from error
        raise


def within_offsets(records: DataFrame, starts: dict[int, int], ends: dict[int, int], topic: str = INPUT_TOPIC) -> DataFrame:
    """Landed records of the same stretch; the bounds are plain comparisons, so they reach the scan."""
    offset = F.col("offset")
    ranges = [(F.col("partition") == p) & (offset >= starts[p]) & (offset < ends[p]) for p in starts]
    return records.where((F.col("topic") == topic) & reduce(lambda a, b: a | b, ranges, F.lit(False)))
