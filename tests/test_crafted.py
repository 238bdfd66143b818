"""Jobs over a small landing built by the test, full of odd rows, against brute force."""

import datetime as dt
import os
import re
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagstream.functions.json_object import starts_with_object
from tagstream.plans import jobs
from tests.streams import _ARROW_SCHEMA

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)

# Values made up for the test: tag edge cases, corrupted UTF-8, lenient JSON,
# an empty and a null value, and one long post.
VALUES = [
    b"#a #b #a",
    b"\xf0#ab",
    None,
    b"",
    b"x#y http://h/p#frag",
    "＃wide #café".encode(),
    b"{a:'#j', 'c':'#fff',}",
    b'{"t":"#k","t":"#k"}',
    b"#A#a\n#b",
    (" ".join(f"#t{i % 40}" for i in range(3000))).encode(),
    b"\xe2#x\xff",
    b"  plain  ",
]


@pytest.fixture(scope="module")
def landing():
    folder = tempfile.mkdtemp(prefix="crafted-")
    rows = []
    for i, v in enumerate(VALUES):
        rows.append(dict(key=None if i % 3 else b"acct-1", value=v, topic="twitter-topic",
                         partition=i % 2, offset=100 + i, timestamp=T0 + dt.timedelta(seconds=i),
                         timestampType=0))
    rows += [dict(r) for r in rows[:4]]  # exact repeated deliveries
    cols = {f.name: [r[f.name] for r in rows] for f in _ARROW_SCHEMA}
    pq.write_table(pa.table(cols, schema=_ARROW_SCHEMA), os.path.join(folder, "tweet_records.parquet"))
    pq.write_table(pa.table({f.name: [] for f in _ARROW_SCHEMA}, schema=_ARROW_SCHEMA),
                   os.path.join(folder, "reset_records.parquet"))
    log = pa.table(
        {
            "batch_id": [0, 0, 1, 1, 2, 2],
            "batch_time": [T0 + dt.timedelta(seconds=10 * (b + 1)) for b in (0, 0, 1, 1, 2, 2)],
            "topic": ["twitter-topic"] * 6,
            "partition": [0, 1, 0, 1, 0, 1],
            "from_offset": [100, 100, 106, 106, 200, 200],
            "until_offset": [106, 106, 200, 200, 200, 200],
        },
        schema=pa.schema([("batch_id", pa.int64()), ("batch_time", pa.timestamp("us", tz="UTC")),
                          ("topic", pa.string()), ("partition", pa.int32()),
                          ("from_offset", pa.int64()), ("until_offset", pa.int64())]),
    )
    pq.write_table(log, os.path.join(folder, "batch_offsets.parquet"))
    return folder


def text(v):
    return None if v is None else v.decode("utf-8", "replace")


def tags(v):
    return re.findall(r"#\w+", text(v) or "", re.ASCII)


def batch_of(i):
    return 0 if 100 + i < 106 else 1


def test_extract_hashtags(spark, landing):
    got = Counter(tuple(r) for r in jobs.extract_hashtags(spark, landing).collect())
    want = Counter((i % 2, 100 + i, p + 1, t) for i, v in enumerate(VALUES) for p, t in enumerate(tags(v)))
    assert got == want


def test_counts_and_reports(spark, landing):
    counts = {r.batch_id: r.n for r in jobs.batch_tweet_count(spark, landing).collect()}
    assert counts == {0: 6, 1: 6, 2: 0}
    per_batch = {}
    for i, v in enumerate(VALUES):
        per_batch.setdefault(batch_of(i), Counter()).update(tags(v))
    reports = {r.batch_id: r.report for r in jobs.hashtag_report(spark, landing).collect()}
    for b in (0, 1, 2):
        c = per_batch.get(b, Counter())
        assert reports[b] == "".join(f"{t}|{n}\n" for t, n in sorted(c.items(), key=lambda kv: (-kv[1], kv[0])))
    whole = sum(per_batch.values(), Counter())
    got = {r.hashtag: (r.n, r.tweets) for r in jobs.all_time_hashtag_counts(spark, landing).collect()}
    assert got == {t: (n, sum(1 for v in VALUES if t in tags(v))) for t, n in whole.items()}


def test_json_only_tags(spark, landing):
    got = Counter(tuple(r) for r in jobs.json_hashtags(spark, landing).collect())
    want = Counter(
        (i % 2, 100 + i, p + 1, t)
        for i, v in enumerate(VALUES) if starts_with_object(text(v))
        for p, t in enumerate(tags(v))
    )
    assert got == want and {r[3] for r in got} == {"#j", "#fff"}


def test_live_totals_match(spark, landing):
    got = {r.hashtag: r.n for r in jobs.live_hashtag_totals(spark, landing).collect()}
    assert got == dict(sum((Counter(tags(v)) for v in VALUES), Counter()))
    assert jobs.live_tweet_total(spark, landing).first().total == len(VALUES)


def test_text_and_ingest_statuses(spark, landing):
    got = {(r.partition, r.offset): r.text for r in jobs.tweet_text(spark, landing).collect()}
    assert got == {(i % 2, 100 + i): text(v) for i, v in enumerate(VALUES)}
    rows = {r.offset: r for r in jobs.record_ingest(spark, landing, out_dir=tempfile.mkdtemp(prefix="crafted-ingest-")).collect()}
    for i, v in enumerate(VALUES):
        row = rows[100 + i]
        if v is None:
            want = "null_value"
        else:
            try:
                v.decode("utf-8")
                want = "ok"
            except UnicodeDecodeError:
                want = "bad_utf8"
        assert (row.status, row.text, row.batch_id) == (want, text(v), batch_of(i))
        assert row.key == (None if i % 3 else "acct-1")


def test_summary_and_replay(spark, landing):
    summary = {r.batch_id: (r.records, r.tagged, r.uses, r.distinct_tags) for r in jobs.batch_tag_summary(spark, landing).collect()}
    want = {}
    for b in (0, 1, 2):
        vals = [v for i, v in enumerate(VALUES) if batch_of(i) == b]
        all_tags = [t for v in vals for t in tags(v)]
        want[b] = (len(vals), sum(1 for v in vals if tags(v)), len(all_tags), len(set(all_tags)))
    assert summary == want
    msgs = {(r.batch_id, r.sink): r.value for r in jobs.offset_log_replay(spark, landing).collect()}
    assert msgs[(0, "console")] == "Preprocessed tweets in last 10 seconds (6 total tweets):"
    assert msgs[(2, "console")] == "Preprocessed tweets in last 10 seconds (0 total tweets):"
    assert msgs[(0, "tweet-count-topic")] == "6" and msgs[(1, "tweet-count-topic")] == "12"
    assert (2, "tweet-count-topic") not in msgs and msgs[(2, "popular-hashtag-topic")] == ""


def test_resets_in_a_hand_built_log(spark):
    folder = tempfile.mkdtemp(prefix="crafted-resets-")
    # Made-up stream: tweets per batch, and the batches whose reset topic got a record.
    tweets_per_batch = [3, 2, 0, 0, 4, 1]
    reset_batches = {1, 3, 5}
    rows, offset, bounds = [], 0, []
    for b, n in enumerate(tweets_per_batch):
        bounds.append((offset, offset + n))
        for _ in range(n):
            rows.append(dict(key=None, value=b"#r", topic="twitter-topic", partition=0, offset=offset,
                             timestamp=T0, timestampType=0))
            offset += 1
    resets, r_bounds, r_off = [], [], 0
    for b in range(len(tweets_per_batch)):
        lo = r_off
        if b in reset_batches:
            resets.append(dict(key=b"ops", value=None, topic="reset-value-topic", partition=0, offset=r_off,
                               timestamp=T0, timestampType=0))
            r_off += 1
        r_bounds.append((lo, r_off))
    for name, recs in (("tweet_records", rows + rows[:2]), ("reset_records", resets + resets[:1])):
        cols = {f.name: [r[f.name] for r in recs] for f in _ARROW_SCHEMA}
        pq.write_table(pa.table(cols, schema=_ARROW_SCHEMA), os.path.join(folder, f"{name}.parquet"))
    log_rows = [(b, T0 + dt.timedelta(seconds=10 * (b + 1)), t, 0, lo, hi)
                for b in range(len(tweets_per_batch))
                for t, (lo, hi) in (("twitter-topic", bounds[b]), ("reset-value-topic", r_bounds[b]))]
    names = ["batch_id", "batch_time", "topic", "partition", "from_offset", "until_offset"]
    log = pa.table({k: [r[i] for r in log_rows] for i, k in enumerate(names)},
                   schema=pa.schema([("batch_id", pa.int64()), ("batch_time", pa.timestamp("us", tz="UTC")),
                                     ("topic", pa.string()), ("partition", pa.int32()),
                                     ("from_offset", pa.int64()), ("until_offset", pa.int64())]))
    pq.write_table(log, os.path.join(folder, "batch_offsets.parquet"))

    got = {r.batch_id: (r.n, r.reset, r.total) for r in jobs.resettable_tweet_total(spark, folder).collect()}
    total, want = 0, {}
    for b, n in enumerate(tweets_per_batch):
        total = (0 if b in reset_batches else total) + n
        want[b] = (n, b in reset_batches, total)
    assert got == want
