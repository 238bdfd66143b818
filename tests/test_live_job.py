"""The standing job over landed files, batch by batch, with restarts and resets."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from tagstream.functions.text import COUNT_TOPIC, REPORT_TOPIC
from tagstream.streaming.live_job import CONSOLE, LiveJob, read_ledger, read_messages
from tagstream.sources.records import stream_records
from tests.streams import land, record

# Posts made up for the test, one list per micro-batch.
TWEETS = [
    ["#b #a #b", "#A #a #b", "plain"],
    [],
    ["no tags"],
    ["#a#c", "#c"],
    ["#z #y"],
    [],
    ["#a"],
    [None, "#a"],
]
RESET_BATCHES = {4, 5}

R0 = "#b|3\n#a|2\n#A|1\n"
R3 = "#c|2\n#a|1\n"
R4 = "#y|1\n#z|1\n"
R6 = "#a|1\n"
REPORTS = [R0, "", "", R3, R4, "", R6, R6]
COUNTS = [3, 0, 1, 2, 1, 0, 1, 2]
TOTALS = ["3", None, "4", "6", "7", None, "8", "10"]
RESET_TOTALS = ["3", None, "4", "6", "1", None, "1", "3"]


def land_scenario(base: str) -> tuple[str, str]:
    tweets, resets = os.path.join(base, "tweets"), os.path.join(base, "resets")
    offset, start = 0, time.time() - 1000
    for b, texts in enumerate(TWEETS):
        rows = []
        for t in texts:
            rows.append(record("twitter-topic", offset, t, seconds=b * 10))
            offset += 1
        land(tweets, f"part-{b:03d}.parquet", rows, start + b)
        reset_rows = [record("reset-value-topic", b, "reset")] if b in RESET_BATCHES else []
        land(resets, f"part-{b:03d}.parquet", reset_rows, start + b)
    return tweets, resets


def outputs(spark, output):
    rows = read_messages(spark, output).collect()
    return {(r.batch_id, r.sink): r.value for r in rows}


def expected(totals):
    want = {}
    for b in range(len(TWEETS)):
        want[(b, CONSOLE)] = f"Preprocessed tweets in last 10 seconds ({COUNTS[b]} total tweets):"
        want[(b, REPORT_TOPIC)] = REPORTS[b]
        if totals[b] is not None:
            want[(b, COUNT_TOPIC)] = totals[b]
    return want


def run(spark, job, *folders):
    stream = None
    for folder in folders:
        s = stream_records(spark, folder, max_files_per_trigger=1)
        stream = s if stream is None else stream.unionByName(s)
    job.start(stream, available_now=True).awaitTermination()


def test_batches_give_exact_payloads(spark):
    base = tempfile.mkdtemp(prefix="live-")
    tweets, _ = land_scenario(base)
    job = LiveJob(checkpoint=f"{base}/ck", output=f"{base}/out", heartbeat=False, console=False)
    run(spark, job, tweets)
    assert outputs(spark, job.output) == expected(TOTALS)
    ledger = {r.batch_id: r.total for r in read_ledger(spark, job.checkpoint).collect()}
    assert ledger == {0: 3, 1: 3, 2: 4, 3: 6, 4: 7, 5: 7, 6: 8, 7: 10}


def test_reset_topic_zeroes_the_total_first(spark):
    base = tempfile.mkdtemp(prefix="live-reset-")
    tweets, resets = land_scenario(base)
    job = LiveJob(
        checkpoint=f"{base}/ck", output=f"{base}/out", reset_topic="reset-value-topic",
        heartbeat=False, console=False,
    )
    run(spark, job, tweets, resets)
    assert outputs(spark, job.output) == expected(RESET_TOTALS)


class FailingOnce(LiveJob):
    """Fails batch 3 after its ledger row is written, the first time only."""

    failed = False

    def publish(self, messages, line):
        if not FailingOnce.failed and messages.first()["batch_id"] == 3:
            FailingOnce.failed = True
            raise RuntimeError("delivery failed")
        super().publish(messages, line)


def test_crash_and_restart_gives_the_clean_result(spark):
    base = tempfile.mkdtemp(prefix="live-crash-")
    tweets, _ = land_scenario(base)
    settings = dict(checkpoint=f"{base}/ck", output=f"{base}/out", heartbeat=False, console=False)
    failed = False
    try:
        run(spark, FailingOnce(**settings), tweets)
    except Exception:
        failed = True
    assert failed and FailingOnce.failed
    assert outputs(spark, settings["output"])[(2, COUNT_TOPIC)] == "4"
    assert (3, COUNT_TOPIC) not in outputs(spark, settings["output"])
    run(spark, LiveJob(**settings), tweets)
    assert outputs(spark, settings["output"]) == expected(TOTALS)


def test_repeated_delivery_counts_once_across_batches(spark):
    base = tempfile.mkdtemp(prefix="live-dup-")
    folder = os.path.join(base, "tweets")
    start = time.time() - 100
    land(folder, "a.parquet", [record("twitter-topic", 0, "#x"), record("twitter-topic", 1, "#y")], start)
    land(folder, "b.parquet", [record("twitter-topic", 1, "#y"), record("twitter-topic", 2, "#x")], start + 1)
    job = LiveJob(checkpoint=f"{base}/ck", output=f"{base}/out", heartbeat=False, console=False)
    run(spark, job, folder)
    got = outputs(spark, job.output)
    assert got[(0, COUNT_TOPIC)] == "2"
    assert got[(1, COUNT_TOPIC)] == "3"
    assert got[(1, REPORT_TOPIC)] == "#x|1\n"


def test_idle_triggers_still_report(spark):
    base = tempfile.mkdtemp(prefix="live-idle-")
    folder = os.path.join(base, "empty")
    os.makedirs(folder)
    job = LiveJob(
        checkpoint=f"{base}/ck", output=f"{base}/out", interval="1 second", heartbeat=True, console=False
    )
    query = job.start(stream_records(spark, folder))
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            if os.path.isdir(job.output) and len([d for d in os.listdir(job.output) if d.startswith("batch_id=")]) >= 3:
                break
            time.sleep(0.5)
    finally:
        query.stop()
    rows = read_messages(spark, job.output)
    consoles = rows.where(F.col("sink") == CONSOLE).select("value").distinct().collect()
    assert [r.value for r in consoles] == ["Preprocessed tweets in last 10 seconds (0 total tweets):"]
    assert rows.where(F.col("sink") == REPORT_TOPIC).where(F.col("value") != "").count() == 0
    assert rows.where(F.col("sink") == COUNT_TOPIC).count() == 0
    assert rows.select("batch_id").distinct().count() >= 3
