"""Running counts in stream state survive a stop and do not double count."""

import datetime as dt
import os
import re
import tempfile
import time
from collections import Counter

from pyspark.sql import functions as F

from tagstream.sinks.writers import read_by_batch, write_by_batch
from tagstream.sources.records import stream_records
from tagstream.streaming import stateful
from tests.streams import land, record

# Posts made up for the test.
TEXTS = ["#a #b", "#a", None, "x#a#C", "", "#b #b", "late #a", "#C"]


def rows(batch):
    return [record("twitter-topic", off, TEXTS[off % len(TEXTS)], partition=off % 2, seconds=off * 3.0) for off in batch]


def run(spark, aggregate_fn, folder, base):
    agg = aggregate_fn(stateful.distinct_stream(stream_records(spark, folder, max_files_per_trigger=1)))
    stateful.start_changelog(agg, f"{base}/ck", f"{base}/out", available_now=True).awaitTermination()


def landed(base):
    folder = os.path.join(base, "in")
    start = time.time() - 100
    land(folder, "f0.parquet", rows(range(0, 10)), start)
    land(folder, "f1.parquet", rows(range(8, 20)), start + 1)  # offsets 8, 9 landed twice
    return folder, start


def test_totals_resume_after_stop(spark):
    base = tempfile.mkdtemp(prefix="state-")
    folder, start = landed(base)
    run(spark, stateful.tweet_total, folder, base)
    assert stateful.latest(spark, f"{base}/out", [], ["total"]).first().total == 20
    land(folder, "f2.parquet", rows(range(15, 30)), start + 2)  # 15..19 again
    run(spark, stateful.tweet_total, folder, base)
    assert stateful.latest(spark, f"{base}/out", [], ["total"]).first().total == 30


def test_hashtag_totals_resume_after_stop(spark):
    base = tempfile.mkdtemp(prefix="state-tags-")
    folder, start = landed(base)
    run(spark, stateful.hashtag_totals, folder, base)
    land(folder, "f2.parquet", rows(range(15, 30)), start + 2)
    run(spark, stateful.hashtag_totals, folder, base)
    got = {r.hashtag: r.n for r in stateful.latest(spark, f"{base}/out", ["hashtag"], ["n"]).collect()}
    want = Counter(t for off in range(30) for t in re.findall(r"#\w+", TEXTS[off % len(TEXTS)] or "", re.ASCII))
    assert got == dict(want)


def test_event_time_windows_take_late_records(spark):
    base = tempfile.mkdtemp(prefix="state-time-")
    folder = os.path.join(base, "in")
    start = time.time() - 100
    land(folder, "f0.parquet", [record("twitter-topic", 0, "#a", seconds=12), record("twitter-topic", 1, "#a", seconds=25)], start)
    late = record("twitter-topic", 2, "#a #b", seconds=-7200 + 15)  # two hours late
    nowhen = dict(record("twitter-topic", 3, "#a"), timestampType=-1,
                  timestamp=dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=dt.timezone.utc))
    land(folder, "f1.parquet", [late, nowhen, record("twitter-topic", 4, "#a", seconds=19)], start + 1)
    run(spark, stateful.event_time_counts, folder, base)
    got = {
        (r.window_start.strftime("%H:%M:%S"), r.hashtag): r.n
        for r in stateful.latest(spark, f"{base}/out", ["window_start", "hashtag"], ["n"]).collect()
    }
    assert got == {("00:00:10", "#a"): 2, ("00:00:20", "#a"): 1, ("22:00:10", "#a"): 1, ("22:00:10", "#b"): 1}


def test_watermark_evicts_old_windows_from_state(spark):
    base = tempfile.mkdtemp(prefix="state-wm-")
    folder = os.path.join(base, "in")
    start = time.time() - 100
    land(folder, "f0.parquet", [record("twitter-topic", 0, "#a", seconds=600)], start)
    land(folder, "f1.parquet", [record("twitter-topic", 1, "#a", seconds=5)], start + 1)  # ten minutes late

    def state_rows(watermark, name):
        agg = stateful.event_time_counts(
            stateful.distinct_stream(stream_records(spark, folder, max_files_per_trigger=1), dedupe=False),
            watermark=watermark,
        )
        query = stateful.start_changelog(agg, f"{base}/{name}/ck", f"{base}/{name}/out", available_now=True, rocksdb=True)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert state_rows(None, "kept") == 2
    assert state_rows("1 minute", "bounded") == 1


def test_event_time_counts_resume_and_update_old_windows(spark):
    base = tempfile.mkdtemp(prefix="state-time-resume-")
    folder = os.path.join(base, "in")
    start = time.time() - 100
    land(folder, "f0.parquet", [record("twitter-topic", 0, "#a #b", seconds=3), record("twitter-topic", 1, "#a", seconds=14)], start)
    run(spark, stateful.event_time_counts, folder, base)
    # after the restart: a copy of offset 1, and a record late for the first window
    land(folder, "f1.parquet", [record("twitter-topic", 1, "#a", seconds=14), record("twitter-topic", 2, "#b", seconds=7)], start + 1)
    run(spark, stateful.event_time_counts, folder, base)
    got = {
        (r.window_start.strftime("%H:%M:%S"), r.hashtag): r.n
        for r in stateful.latest(spark, f"{base}/out", ["window_start", "hashtag"], ["n"]).collect()
    }
    assert got == {("00:00:00", "#a"): 1, ("00:00:00", "#b"): 2, ("00:00:10", "#a"): 1}


def test_changes_of_one_large_batch_stay_spread(spark, tmp_path):
    """Looking up replaced writes must not bring all rows of a batch to one task."""
    out = str(tmp_path / "changes")
    write = lambda n: write_by_batch(spark.range(0, 100, 1, 4).select(F.lit(1).cast("long").alias("batch_id"), F.col("id").alias("key"), F.lit(n).alias("n")), out)
    write(1)
    write(2)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rows were many
    try:
        log = read_by_batch(spark, out, ["key", "n"])
        assert {(r.key, r.n) for r in log.collect()} == {(k, 2) for k in range(100)}
        assert "SortMergeJoin" not in log._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
