"""Jobs without expected-result SQL, checked against Python brute force on the tables."""

import os
import re
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tagstream.functions.json_object import starts_with_object
from tagstream.plans import jobs, ledger
from tagstream.plans.ingest import merge_landing, read_merged
from tagstream.sources.records import read_records
from tests.conftest import data_root, table_folder

FOLDERS = ["sf0.01", "odd"]


def distinct_values(data_dir):
    rows = duckdb.sql(
        f"SELECT DISTINCT \"partition\", \"offset\", value FROM read_parquet('{data_dir}/tweet_records.parquet')"
    ).fetchall()
    return {(p, o): (None if v is None else bytes(v)) for p, o, v in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_tweet_text_decodes_every_record(spark, folder):
    data_dir = table_folder(folder)
    want = {k: (None if v is None else v.decode("utf-8", "replace")) for k, v in distinct_values(data_dir).items()}
    got = {(r.partition, r.offset): r.text for r in jobs.tweet_text(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_hashtags_brute_force(spark, folder):
    data_dir = table_folder(folder)
    want, rejected = Counter(), set()
    for (p, o), v in distinct_values(data_dir).items():
        text = None if v is None else v.decode("utf-8", "replace")
        if starts_with_object(text):
            for i, tag in enumerate(re.findall(r"#\w+", text, re.ASCII)):
                want[(p, o, i + 1, tag)] += 1
        else:
            rejected.add((p, o))
    base = tempfile.mkdtemp(prefix="json-")
    got = Counter(tuple(r) for r in jobs.json_hashtags(spark, data_dir, out_dir=base).collect())
    assert got == want and sum(got.values()) > 0
    from tagstream.sinks.writers import read_table

    assert {tuple(r) for r in read_table(spark, f"{base}/rejects").collect()} == rejected


def test_json_report_counts_rejects(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rep = jobs.json_hashtag_report(spark, data_dir)
    counts = jobs.batch_tweet_count(spark, data_dir)
    accepted = (
        jobs.json_hashtags(spark, data_dir).select("partition", "offset").distinct().count()
    )
    total_rejected = rep.agg(F.sum("rejected")).first()[0]
    records = counts.agg(F.sum("n")).first()[0]
    assert total_rejected < records and total_rejected > 0
    assert rep.count() == counts.count()
    assert accepted <= records - total_rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_ingest_statuses(spark, folder):
    data_dir = table_folder(folder)
    base = tempfile.mkdtemp(prefix="ingest-")
    got = {(r.partition, r.offset): r for r in jobs.record_ingest(spark, data_dir, out_dir=base).collect()}
    values = distinct_values(data_dir)
    assert set(got) == set(values)
    for key, v in values.items():
        row = got[key]
        if v is None:
            assert row.status == "null_value" and row.text is None
        else:
            try:
                v.decode("utf-8")
                assert row.status == "ok"
            except UnicodeDecodeError:
                assert row.status == "bad_utf8"
            assert row.text == v.decode("utf-8", "replace")
    assert Counter(r.status for r in got.values())["ok"] > 0
    files = sorted(f for _, _, fs in os.walk(base) for f in fs)
    again = jobs.record_ingest(spark, data_dir, out_dir=base)
    assert again.count() == len(values)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got.values()))
    assert sorted(f for _, _, fs in os.walk(base) for f in fs if f.endswith(".parquet")) == [
        f for f in files if f.endswith(".parquet")
    ]


def test_upsert_is_split_invariant_and_idempotent(spark):
    data_dir = table_folder("odd")
    records = read_records(spark, f"{data_dir}/tweet_records.parquet")
    whole = jobs.record_table_upsert(spark, data_dir, table_dir=tempfile.mkdtemp(prefix="upsert-"))
    table = tempfile.mkdtemp(prefix="upsert-split-")
    parts = records.randomSplit([0.3, 0.3, 0.4], seed=4)
    for part in parts:
        merge_landing(spark, table, part)
    merge_landing(spark, table, parts[1])  # a retried landing
    merge_landing(spark, table, records)  # every row landed again
    split = read_merged(spark, table)
    key = ["topic", "partition", "offset"]
    assert split.count() == split.select(*key).distinct().count()
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    assert whole.count() == records.select(*key).distinct().count()
    landed = duckdb.sql(
        f"SELECT DISTINCT key, value, topic, \"partition\", \"offset\", epoch_us(timestamp), timestampType "
        f"FROM read_parquet('{data_dir}/tweet_records.parquet')"
    ).fetchall()
    norm = lambda r: tuple(bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v for v in r)
    stored = whole.selectExpr("key", "value", "topic", "partition", "offset", "unix_micros(timestamp)", "timestampType")
    assert Counter(norm(r) for r in stored.collect()) == Counter(norm(r) for r in landed)


def test_ledger_resumes_and_retries_idempotently(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    records = read_records(spark, f"{data_dir}/tweet_records.parquet")
    log = jobs.load_log(spark, data_dir)
    path = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    first = ledger.advance(spark, records, log, path, until_batch=40)
    assert first.agg(F.max("batch_id")).first()[0] == 40
    second = ledger.advance(spark, records, log, path)
    assert second.agg(F.min("batch_id")).first()[0] == 41
    whole = jobs.running_tweet_total(spark, data_dir, ledger_dir=tempfile.mkdtemp(prefix="ledger-whole-"))
    resumed = ledger.read_batch_blocks(spark, path, ledger.LEDGER_COLUMNS)
    assert resumed.exceptAll(whole).count() == 0 and whole.exceptAll(resumed).count() == 0
    # a retried batch replaces its own row
    ledger.write_batch_blocks(whole.where("batch_id = 50"), path)
    again = ledger.read_batch_blocks(spark, path, ledger.LEDGER_COLUMNS)
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0


def test_approx_distinct_within_ten_percent(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    est = {r.batch_id: r.distinct_est for r in jobs.approx_distinct_hashtags(spark, data_dir).collect()}
    exact = {r.batch_id: r.distinct_tags for r in jobs.batch_tag_summary(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for b, n in exact.items():
        if n == 0:
            assert est[b] == 0.0
        else:
            assert abs(est[b] - n) <= 0.1 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    data_dir = table_folder(folder)
    counts = {r.hashtag: r.n for r in jobs.all_time_hashtag_counts(spark, data_dir).collect()}
    total = sum(counts.values())
    got = {r.hashtag: r.n_est for r in jobs.approx_heavy_hitters(spark, data_dir).collect()}
    for tag, c in counts.items():
        if c >= 0.01 * total:
            assert tag in got and abs(got[tag] - c) <= 0.05 * c
        if c < 0.005 * total:
            assert tag not in got
    assert got


def test_tag_totals_resume_from_snapshot(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    records = read_records(spark, f"{data_dir}/tweet_records.parquet")
    log = jobs.load_log(spark, data_dir)
    path = tempfile.mkdtemp(prefix="tags-")
    first = ledger.advance_tag_totals(spark, records, log, path, until_batch=30).collect()
    assert max(r.batch_id for r in first) == 30
    assert ledger.advance_tag_totals(spark, records, log, path, until_batch=30).count() == 0
    second = ledger.advance_tag_totals(spark, records, log, path).collect()
    assert min(r.batch_id for r in second) > 30
    whole = jobs.running_hashtag_totals(spark, data_dir, state_dir=tempfile.mkdtemp(prefix="tags-whole-"))
    assert Counter(map(tuple, first + second)) == Counter(map(tuple, whole.collect()))


def test_sinks_send_null_key_messages(spark, capsys):
    data_dir = os.path.join(data_root(), "sf0.001")
    lines = jobs.console_sink(spark, data_dir).orderBy("batch_id").collect()
    printed = [x for x in capsys.readouterr().out.splitlines() if x.startswith("Preprocessed")]
    assert printed == [r.line for r in lines]
    reports = jobs.hashtag_report_sink(spark, data_dir).collect()
    batches = jobs.batch_tweet_count(spark, data_dir).collect()
    assert len(reports) == len(batches)
    assert {r.topic for r in reports} == {"popular-hashtag-topic"} and all(r.key is None for r in reports)
    assert any(r.value == "" for r in reports) or all(b.n > 0 for b in batches)
    totals = jobs.tweet_total_sink(spark, data_dir).collect()
    assert [r.value for r in sorted(totals, key=lambda r: r.batch_id)] == [
        r.value for r in jobs.total_changes(spark, data_dir).orderBy("batch_id").collect()
    ]
    assert {r.topic for r in totals} == {"tweet-count-topic"}


def _membership(data_dir):
    """(partition, offset) -> batch_id, straight from the offset log."""
    rows = duckdb.sql(
        f"""SELECT DISTINCT t."partition", t."offset", l.batch_id
        FROM read_parquet('{data_dir}/tweet_records.parquet') t
        JOIN read_parquet('{data_dir}/batch_offsets.parquet') l
          ON l.topic = 'twitter-topic' AND t.topic = l.topic AND t."partition" = l."partition"
         AND t."offset" >= l.from_offset AND t."offset" < l.until_offset"""
    ).fetchall()
    return {(p, o): b for p, o, b in rows}


def _report(counter):
    return "".join(f"{t}|{n}\n" for t, n in sorted(counter.items(), key=lambda kv: (-kv[1], kv[0])))


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_hashtag_report_brute_force(spark, folder):
    data_dir = table_folder(folder)
    member = _membership(data_dir)
    rejected, tags = Counter(), {}
    for key, v in distinct_values(data_dir).items():
        b = member[key]
        text = None if v is None else v.decode("utf-8", "replace")
        if starts_with_object(text):
            tags.setdefault(b, Counter()).update(re.findall(r"#\w+", text, re.ASCII))
        else:
            rejected[b] += 1
    got = {r.batch_id: (r.rejected, r.report) for r in jobs.json_hashtag_report(spark, data_dir).collect()}
    batches = {r[0] for r in duckdb.sql(f"SELECT DISTINCT batch_id FROM read_parquet('{data_dir}/batch_offsets.parquet')").fetchall()}
    assert set(got) == batches
    for b in batches:
        assert got[b] == (rejected[b], _report(tags.get(b, Counter()))), b


@pytest.mark.parametrize("folder", FOLDERS)
def test_live_job_laws(spark, folder):
    data_dir = table_folder(folder)
    rows = jobs.live_hashtag_job(spark, data_dir).collect()
    records = len(distinct_values(data_dir))
    consoles = [r for r in rows if r.sink == "console"]
    counted = sum(int(re.search(r"\((\d+) total tweets\)", r.value).group(1)) for r in consoles)
    assert counted == records
    totals = sorted((r.batch_id, int(r.value)) for r in rows if r.sink == "tweet-count-topic")
    assert totals[-1][1] == records
    reported = Counter()
    for r in rows:
        if r.sink == "popular-hashtag-topic":
            for line in r.value.splitlines():
                tag, n = line.rsplit("|", 1)
                reported[tag] += int(n)
    whole = {r.hashtag: r.n for r in jobs.all_time_hashtag_counts(spark, data_dir).collect()}
    assert dict(reported) == whole


def test_ingest_of_clean_records_has_an_empty_quarantine(spark):
    from tagstream.plans.ingest import ingest, read_ingested, write_ingest

    data_dir = os.path.join(data_root(), "sf0.001")
    records = read_records(spark, f"{data_dir}/tweet_records.parquet").where("value IS NOT NULL")
    rows = ingest(records.where("octet_length(value) < 3 AND value = CAST('ok' AS BINARY)"), jobs.load_log(spark, data_dir))
    base = tempfile.mkdtemp(prefix="ingest-empty-")
    write_ingest(rows, base)
    assert read_ingested(spark, base, "quarantine").count() == 0
