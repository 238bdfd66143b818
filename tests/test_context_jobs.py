"""Newest posts of a tag, distinct tags by range, and the repair of an outage, against plain Python."""

import datetime as dt
import re

import pytest

from tagstream.operators.sketches import batch_sketches, distinct_in_ranges
from tagstream.plans import backlog, jobs
from tagstream.sources import records as S
from tests.conftest import table_folder
from tests.streams import T0, record


def members(spark, data_dir):
    """Distinct records with batch id, batch time and text."""
    log = [r for r in spark.read.parquet(f"{data_dir}/batch_offsets.parquet").distinct().collect() if r.topic == "twitter-topic"]
    rows = {(r.partition, r.offset): r for r in spark.read.parquet(f"{data_dir}/tweet_records.parquet").collect()}
    for (partition, offset), r in rows.items():
        for b in log:
            if b.partition == partition and b.from_offset <= offset < b.until_offset:
                yield r, b, None if r.value is None else bytes(r.value).decode("utf-8", "replace")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_latest_tweets(spark, tables):
    data_dir, found = table_folder(tables), {}
    for r, b, text in members(spark, data_dir):
        for tag in set(re.findall(r"(?a)#\w+", text or "")):
            found.setdefault(tag, []).append(((-b.batch_id, -r.timestamp.timestamp(), r.partition, -r.offset), b.batch_id, r.partition, r.offset, text))
    want = {(tag, pos + 1, *row[1:]) for tag, rows in found.items() for pos, row in enumerate(sorted(rows)[:10])}
    got = [tuple(r) for r in jobs.latest_tweets_per_hashtag(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_distinct_tags_by_range(spark, tmp_path):
    data_dir, day = table_folder("sf0.01"), {}
    for _, b, text in members(spark, data_dir):
        day.setdefault(b.batch_time, set()).update(re.findall(r"(?a)#\w+", text or ""))
    got = jobs.distinct_hashtags_by_range(spark, data_dir, store_dir=str(tmp_path / "sketches")).collect()
    assert len(got) == 3 * len({r.range_end for r in got}) > 0
    for r in got:
        exact = set().union(*(tags for t, tags in day.items() if r.range_end - dt.timedelta(minutes=r.minutes) < t <= r.range_end))
        assert r.distinct_est == pytest.approx(len(exact), rel=0.1)


def test_ranges_by_hand(spark):
    """Made-up batches: one without tags, and a gap of an hour that gives empty ranges."""
    spine = spark.createDataFrame([(0, 600), (1, 601), (2, 4800)], "batch_id long, t long").selectExpr("batch_id", "timestamp_seconds(t) AS batch_time")
    occurrences = spark.createDataFrame([(0, "#a"), (0, "#b"), (2, "#a"), (2, "#c")], "batch_id long, hashtag string")
    got = {(int(r.range_end.timestamp()), r.minutes): r.distinct_est for r in distinct_in_ranges(batch_sketches(occurrences, spine), (10, 120)).collect()}
    assert len(got) == 2 * 8 and got[600, 10] == pytest.approx(2, abs=0.01) and got[1200, 10] == 0 and got[4200, 10] == 0
    assert got[4800, 10] == pytest.approx(2, abs=0.01) and got[4800, 120] == pytest.approx(3, abs=0.01)
    assert distinct_in_ranges(batch_sketches(occurrences.limit(0), spine.limit(0)), (10,)).count() == 0


def test_outage_by_hand(spark, tmp_path):
    """A stop of 25 seconds: early, late and unordered records, a repeated one, and one outside the read offsets."""
    topic = "twitter-topic"
    rows = [record(topic, 5, "#a #b #a", seconds=3), record(topic, 5, "#a #b #a", seconds=3), record(topic, 6, "#b", seconds=10), record(topic, 7, None, seconds=-500)]
    rows += [record(topic, 8, "#B", 1, seconds=24.999999), record(topic, 9, "#c", 1, seconds=900), record(topic, 4, "#x", seconds=3), record(topic, 10, "#x", 1, seconds=3)]
    landed = spark.createDataFrame([tuple(r.values()) for r in rows], S.RECORD_SCHEMA)
    start = backlog.micros(T0)
    stop = backlog.Outage(7, start, start + 25_000_000, {0: 5, 1: 8}, {0: 8, 1: 10})
    out = str(tmp_path / "messages")
    for _ in range(2):  # a repeated repair gives the same messages once
        got = jobs.repair_outage(spark, landed, stop, 100, out).orderBy("interval_end").collect()
        at = lambda s: (T0 + dt.timedelta(seconds=s)).replace(tzinfo=None)
        assert [tuple(r) for r in got] == [(at(10), 2, "#a|2\n#b|1\n", 102), (at(20), 1, "#b|1\n", 103), (at(25), 2, "#B|1\n#c|1\n", 105)]


def test_bounded_kafka_read_options(spark):
    options = S.kafka_range_options("host:9092", {1: 7, 0: 5}, {0: 9, 1: 7}, group_id="repair")
    assert options["assign"] == '{"twitter-topic": [0, 1]}'
    assert options["startingOffsets"] == '{"twitter-topic": {"0": 5, "1": 7}}'
    assert options["endingOffsets"] == '{"twitter-topic": {"0": 9, "1": 7}}'
    assert options["kafka.group.id"] == "repair"
    with pytest.raises(ValueError):
        S.kafka_range_options("host:9092", {0: 1}, {1: 2})
    with pytest.raises(S.KafkaUnavailable):
        S.read_kafka_range(spark, "host:9092", {0: 1}, {0: 2})
