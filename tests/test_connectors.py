"""Readers and writers: fixed schemas, Kafka options, message shape."""

import tempfile

import pytest

from tagstream.sinks.writers import KAFKA_PRODUCER_OPTIONS, as_messages, kafka_sink_options
from tagstream.sources.records import (
    RECORD_SCHEMA,
    SchemaMismatch,
    kafka_source_options,
    read_records,
)


def test_kafka_source_reads_from_the_start():
    opts = kafka_source_options("127.0.0.1:9092", ["twitter-topic", "reset-value-topic"])
    assert opts["kafka.bootstrap.servers"] == "127.0.0.1:9092"
    assert opts["subscribe"] == "twitter-topic,reset-value-topic"
    assert opts["startingOffsets"] == "earliest"
    assert "kafka.group.id" not in opts
    assert kafka_source_options("b:1", "t", group_id="g")["kafka.group.id"] == "g"


def test_kafka_sink_is_idempotent_and_batched():
    opts = kafka_sink_options("broker:9092")
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["kafka.enable.idempotence"] == "true"
    assert opts["kafka.acks"] == "all"
    assert opts["kafka.compression.type"] == "snappy"
    assert opts["kafka.linger.ms"] == "20"
    assert opts["kafka.batch.size"] == "32768"
    assert set(KAFKA_PRODUCER_OPTIONS) <= set(opts)


def test_reader_refuses_a_different_schema(spark):
    path = tempfile.mkdtemp(prefix="schema-") + "/t.parquet"
    spark.createDataFrame([("k", 1)], "key string, offset int").write.parquet(path)
    with pytest.raises(SchemaMismatch) as err:
        read_records(spark, path)
    assert "key is string, expected binary" in str(err.value)
    assert "missing column value" in str(err.value)


def test_reader_keeps_the_fixed_schema(spark, sf001):
    df = read_records(spark, f"{sf001}/tweet_records.parquet")
    assert df.schema == RECORD_SCHEMA


def test_messages_have_null_keys(spark):
    df = spark.createDataFrame([(7,)], "total long")
    row = as_messages(df, "tweet-count-topic", "total").first()
    assert (row.topic, row.key, row.value) == ("tweet-count-topic", None, "7")


def test_compaction_keeps_only_the_newest_rows(spark):
    from pyspark.sql import functions as F

    from tagstream.sinks.writers import (
        compact_batch_blocks,
        compact_table,
        read_batch_blocks,
        read_table,
        write_batch_blocks,
        write_table,
    )

    base = tempfile.mkdtemp(prefix="compact-")
    rows = spark.range(0, 3000).select(F.col("id").alias("batch_id"), (F.col("id") * 2).alias("v"))
    write_batch_blocks(rows, f"{base}/blocks")
    write_batch_blocks(rows.where("batch_id < 10").withColumn("v", F.lit(-1).cast("long")), f"{base}/blocks")
    compact_batch_blocks(spark, f"{base}/blocks", f"{base}/blocks2", ["batch_id", "v"])
    raw = spark.read.parquet(f"{base}/blocks2")
    assert raw.count() == 3000
    assert read_batch_blocks(spark, f"{base}/blocks2", ["batch_id", "v"]).where("v = -1").count() == 10
    write_table(rows, f"{base}/t")
    write_table(rows.limit(5), f"{base}/t")
    compact_table(spark, f"{base}/t", f"{base}/t2")
    assert spark.read.parquet(f"{base}/t2").count() == 5 and read_table(spark, f"{base}/t2").count() == 5


def test_missing_kafka_connector_is_reported_clearly(spark):
    from tagstream.sinks.writers import write_kafka
    from tagstream.sources.records import KafkaUnavailable, stream_kafka

    with pytest.raises(KafkaUnavailable, match="spark-sql-kafka"):
        stream_kafka(spark, "127.0.0.1:9")
    with pytest.raises(KafkaUnavailable, match="spark-sql-kafka"):
        write_kafka(spark.createDataFrame([("t", None, "v")], "topic string, key string, value string"), "127.0.0.1:9")


def test_stream_reader_refuses_landed_files_of_another_schema(spark):
    from tagstream.sources.records import stream_records

    folder = tempfile.mkdtemp(prefix="stream-schema-")
    spark.createDataFrame([(1, "x")], "offset int, value string").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        stream_records(spark, folder)
    empty = tempfile.mkdtemp(prefix="stream-empty-")
    assert stream_records(spark, empty).isStreaming
