"""Properties over random posts: reports parse back to counts, totals ignore batching."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagstream.operators import hashtags as H
from tagstream.operators import records as R
from tagstream.operators.totals import running_total

# Fragments of made-up posts, including tag edge cases.
WORDS = st.sampled_from(["#a", "#A", "#b", "#ab_1", "x#c", "#", "##d", "#é", "plain", "&#39;", "\n", " "])
POSTS = st.lists(st.one_of(st.none(), st.lists(WORDS, max_size=8).map("".join)), max_size=30)


@settings(max_examples=12, deadline=None)
@given(st.lists(POSTS, min_size=1, max_size=5))
def test_reports_parse_back_to_counts(spark, batches):
    rows = [(b, t) for b, posts in enumerate(batches) for t in posts]
    df = spark.createDataFrame(rows, "batch_id long, text string")
    occ = R.tag_occurrences(R.with_tags(df).select("batch_id", "tags"))
    counts = H.tag_counts(occ, ["batch_id"])
    got = {r.batch_id: r.report for r in H.reports(counts, "batch_id").collect()}
    for b, posts in enumerate(batches):
        want = Counter(t for p in posts for t in re.findall(r"#\w+", p or "", re.ASCII))
        lines = got.get(b, "")
        assert lines == "" or lines.endswith("\n")
        parsed = Counter({ln.rsplit("|", 1)[0]: int(ln.rsplit("|", 1)[1]) for ln in lines.splitlines()})
        assert parsed == want
        order = [(-n, t) for t, n in parsed.items()]
        assert [t for _, t in sorted(order)] == [ln.rsplit("|", 1)[0] for ln in lines.splitlines()]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=1000), min_size=1, max_size=60), st.integers(1, 7))
def test_final_total_ignores_batch_boundaries(spark, sizes, merge):
    df = spark.createDataFrame(list(enumerate(sizes)), "batch_id long, n long")
    merged = df.groupBy((F.col("batch_id") / merge).cast("long").alias("batch_id")).agg(F.sum("n").alias("n"))
    a = running_total(df).agg(F.max("total")).first()[0]
    b = running_total(merged).agg(F.max("total")).first()[0]
    assert a == b == sum(sizes)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 40), st.integers(1000, 200_000)), min_size=1, max_size=25),
    st.lists(st.integers(-20, 400_000), max_size=60),
    st.integers(0, 5),
)
def test_batch_assignment_matches_brute_force(spark, widths, probes, copies):
    import datetime as dt

    from tagstream.operators.batches import batch_records

    ranges, cursor = [], 0
    for b, w in enumerate(widths):
        ranges.append((b, dt.datetime(2026, 5, 4) + dt.timedelta(seconds=10 * b), "twitter-topic", 0, cursor, cursor + w))
        cursor += w
    log = spark.createDataFrame(
        ranges, "batch_id long, batch_time timestamp, topic string, partition int, from_offset long, until_offset long"
    )
    offsets = sorted(set(probes))
    rows = [("twitter-topic", 0, o) for o in offsets] + [("twitter-topic", 0, o) for o in offsets[:copies]]
    recs = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted((r.offset, r.batch_id) for r in batch_records(recs, log).collect())
    want = sorted((o, b) for o in offsets for (b, _, _, _, lo, hi) in ranges if lo <= o < hi)
    assert got == want
