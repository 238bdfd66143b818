"""Landing jobs: clean record table with quarantine, and key-based merge."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.functions.text import decode_text, is_valid_text
from tagstream.operators.batches import batch_records
from tagstream.sinks.writers import append_new_keys
from tagstream.sources.records import RECORD_KEY, RECORD_SCHEMA

# The merged table is partitioned by topic, partition and a block of
# 2**20 consecutive offsets: a landing of recent records touches the last
# block of each partition it covers.
OFFSET_BLOCK_BITS = 20
_STORED_SCHEMA = T.StructType(
    [*RECORD_SCHEMA.fields, T.StructField("offset_block", T.LongType())]
)

CLEAN, QUARANTINE = "clean", "quarantine"
INGEST_COLUMNS = ["partition", "offset", "batch_id", "key", "created_ts", "text", "status"]
INGEST_DDL = (
    "partition int, offset bigint, batch_id bigint, key string, created_ts timestamp, text string, status string"
)


def ingest(records: DataFrame, log: DataFrame) -> DataFrame:
    """One row per record: reading batch, decoded key and text, producer time, status.

    ``status`` is ``null_value`` for a null value, ``bad_utf8`` when the
    value is not well-formed UTF-8, else ``ok``. Records outside every
    logged range keep a null ``batch_id`` rather than being lost.
    """
    recs = batch_records(
        records, log, payload=["key", "value", "timestamp", "timestampType"], how="left"
    )
    status = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~is_valid_text("value"), F.lit("bad_utf8"))
        .otherwise(F.lit("ok"))
    )
    return recs.select(
        "partition",
        "offset",
        "batch_id",
        decode_text("key").alias("key"),
        F.when(F.col("timestampType") != -1, F.col("timestamp")).alias("created_ts"),
        decode_text("value").alias("text"),
        status.alias("status"),
    )


def write_ingest(rows: DataFrame, path: str) -> None:
    """Add ingested rows to ``path/table=clean`` (status ok) or ``path/table=quarantine``.

    One write fills both tables. They are keyed by ``(partition, offset)`` and grouped in folders
    of ``(partition, offset_block)``; only records not stored yet are
    appended, so a rerun on the same input leaves both tables unchanged.
    """
    keyed = rows.withColumn("offset_block", F.shiftright("offset", OFFSET_BLOCK_BITS)).withColumn(
        "table", F.when(F.col("status") == "ok", CLEAN).otherwise(QUARANTINE)
    )
    append_new_keys(keyed, path, ["partition", "offset"], ["table", "partition", "offset_block"])


def read_ingested(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The clean or quarantine table written by ``write_ingest`` (empty if never written)."""
    try:
        return spark.read.parquet(f"{path}/table={table}").select(*INGEST_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], INGEST_DDL)


def merge_landing(spark: SparkSession, table_path: str, landing: DataFrame) -> None:
    """Insert the landing's records whose key the table does not hold yet.

    The table is partitioned by ``(topic, partition, offset_block)``, one
    block per ``2**OFFSET_BLOCK_BITS`` offsets. A merge reads the keys of
    only the blocks the landing touches and appends the landing's new keys.
    Nothing stored is rewritten or removed, so merging the same rows again,
    or retrying a merge, leaves the table as it was, and a merge costs the
    touched blocks, not the whole table.
    """
    rows = (
        landing.select(*RECORD_SCHEMA.fieldNames())
        .distinct()
        .withColumn("offset_block", F.shiftright("offset", OFFSET_BLOCK_BITS))
    )
    append_new_keys(rows, table_path, RECORD_KEY, ["topic", "partition", "offset_block"])


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged record table, one row per key, stored columns only."""
    return spark.read.schema(_STORED_SCHEMA).parquet(table_path).select(*RECORD_SCHEMA.fieldNames())
