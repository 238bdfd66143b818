"""Ledgers after a crash, scans of resumed runs, and writes of large blocks."""

import os

import pytest
from pyspark.sql import functions as F

from tagstream.operators.windows import sliding_sums
from tagstream.plans import jobs, ledger
from tagstream.sinks.writers import read_batch_blocks, within_request_size, write_batch_blocks

LONG_LOG = 3000


@pytest.fixture(scope="module")
def long_log(spark):
    """A made-up log of 3,000 batches that read two records each, and the records."""
    ids = spark.range(LONG_LOG)
    log = ids.select(
        F.col("id").alias("batch_id"),
        F.timestamp_seconds(F.col("id") * 10).alias("batch_time"),
        F.lit("twitter-topic").alias("topic"),
        F.lit(0).alias("partition"),
        (F.col("id") * 2).alias("from_offset"),
        (F.col("id") * 2 + 2).alias("until_offset"),
    )
    records = spark.range(2 * LONG_LOG).select(
        F.lit("twitter-topic").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.encode(F.lit("a #b"), "utf-8").alias("value")
    )
    return log, records


def test_a_half_written_run_is_redone(spark, long_log, tmp_path):
    log, records = long_log
    path = str(tmp_path / "ledger")
    ledger.advance(spark, records, log, path, until_batch=99)
    # A run that died in its commit left only the batches of its second folder.
    lost = log.where("batch_id BETWEEN 1024 AND 2047").select("batch_id", "batch_time", F.lit(2).cast("long").alias("n"), F.lit(-1).cast("long").alias("total"))
    write_batch_blocks(lost, path)
    assert ledger.ledger_state(spark, path) == (99, 200)
    again = ledger.advance(spark, records, log, path)
    assert again.count() == LONG_LOG - 100
    rows = read_batch_blocks(spark, path, ["batch_id", "n", "total", "offsets"])
    assert rows.count() == LONG_LOG
    assert rows.where("n != 2 OR total != 2 * (batch_id + 1) OR offsets[0].until_offset != total").count() == 0
    assert ledger.advance(spark, records, log, path).count() == 0


def test_resumed_scan_gets_offset_bounds(spark, sf001):
    log = jobs.load_log(spark, sf001)
    last = log.agg(F.max("batch_id")).first()[0]
    plan = ledger.pending_records(jobs.load_records(spark, sf001), log.where(F.col("batch_id") >= last - 1))
    text = plan._jdf.queryExecution().explainString(plan._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(offset," in pushed and "LessThanOrEqual(offset," in pushed


def test_large_block_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 40000, numPartitions=8).select(F.lit(7).cast("long").alias("batch_id"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
        write_batch_blocks(rows, str(tmp_path / "t"))
    finally:
        spark.conf.set(size, before)
    files = [f for f in os.listdir(tmp_path / "t" / "batch_block=0") if f.endswith(".parquet")]
    assert len(files) > 1
    assert read_batch_blocks(spark, str(tmp_path / "t"), ["batch_id", "v"]).distinct().count() == 40000


def test_sliding_sums_by_hand(spark):
    spine = spark.createDataFrame([(0, 0), (1, 10), (2, 60), (3, 75)], "batch_id long, s long").select("batch_id", F.timestamp_seconds("s").alias("batch_time"))
    used = spark.createDataFrame([(0, "#a", 2), (1, "#a", 1), (2, "#b", 5)], "batch_id long, hashtag string, n long").join(spine, "batch_id")
    got = {(r.batch_id, r.hashtag): r.n for r in sliding_sums(used, spine, 60, ["hashtag"]).collect()}
    # A window of 60 s reaches back to, but not onto, the batch 60 s earlier.
    assert got == {(0, "#a"): 2, (1, "#a"): 3, (2, "#a"): 1, (2, "#b"): 5, (3, "#b"): 5}


def test_sliding_sums_equal_sums_over_all_pairs(spark):
    rows = [(b, b * 7 % 400) for b in range(60)] + [(60, 7), (61, None), (5, 35)]  # equal times, no time, a row that comes twice
    spine = spark.createDataFrame(rows, "batch_id long, s long").select("batch_id", F.timestamp_seconds("s").alias("batch_time"))
    tags = ["#a", "#b", "#B", None]
    used = [(s, tags[(b + i) % 4], (b * i) % 3) for b, s in rows for i in range(b % 3)]
    per_batch = spark.createDataFrame(used, "s long, hashtag string, n long").select(F.timestamp_seconds("s").alias("batch_time"), "hashtag", "n")
    expected = {}
    for b, t in set(rows):
        for s, tag, n in used:
            if None not in (s, t) and t - 60 < s <= t:
                expected[b, t, tag] = expected.get((b, t, tag), 0) + n
    got = sliding_sums(per_batch, spine.distinct(), 60, ["hashtag"]).select("batch_id", F.unix_seconds("batch_time"), "hashtag", "n").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((*key, n)) for key, n in expected.items())
    assert 0 in expected.values()


def test_sliding_sums_are_not_shuffled_once_windows_are_filled(spark):
    spine = spark.range(100).select(F.col("id").alias("batch_id"), F.timestamp_seconds(F.col("id") * 10).alias("batch_time"))
    used = spine.withColumn("hashtag", F.concat(F.lit("#"), F.col("batch_id") % 7)).withColumn("n", F.lit(1).cast("long"))
    plan = sliding_sums(used, spine, 60, ["hashtag"])._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange" not in plan.split("Join")[0]


def test_jobs_send_their_messages_unasked(spark, sf001, tmp_path, capsys):
    lines = jobs.batch_count_message(spark, sf001).orderBy("batch_id").collect()
    assert [r.message for r in lines] == [x for x in capsys.readouterr().out.splitlines() if x.startswith("Preprocessed")]
    columns = ["batch_id", "topic", "key", "value"]
    for job, topic, value in (
        (jobs.hashtag_report, "popular-hashtag-topic", "report"),
        (jobs.total_changes, "tweet-count-topic", "value"),
        (jobs.resettable_tweet_total, "tweet-count-topic", "total"),
    ):
        out = str(tmp_path / job.__name__)
        result = job(spark, sf001, out_dir=out)
        sent = {r.batch_id: tuple(r)[1:] for r in read_batch_blocks(spark, out, columns).collect()}
        due = result.where("n > 0") if "n" in result.columns else result
        assert sent == {r.batch_id: (topic, None, str(r[value])) for r in due.collect()}


def test_too_long_message_fails_with_its_size(spark):
    rows = spark.createDataFrame([("t", "x" * 20)], "topic string, value string")
    assert within_request_size(rows, 20).first().value == "x" * 20
    with pytest.raises(Exception, match="20 bytes to t is over the maximum request size of 19"):
        within_request_size(rows, 19).collect()
