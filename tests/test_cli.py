import os
import tempfile

from tagstream.__main__ import job_names, main
from tests.conftest import data_root


def test_lists_every_job():
    names = job_names()
    assert "hashtag_report" in names and "offset_log_replay" in names and "load_log" not in names


def test_run_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/report"
    assert main(["run", "batch_tweet_count", "--data", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["batch_id", "batch_time", "n"]


def test_live_available_now_over_landed_files(spark):
    import time

    from tagstream.streaming.live_job import read_ledger, read_messages
    from tests.streams import land, record

    base = tempfile.mkdtemp(prefix="cli-live-")
    folder = os.path.join(base, "in")
    start = time.time() - 100
    # Posts made up for the test, landed as two files.
    land(folder, "a.parquet", [record("twitter-topic", 0, "#x #y"), record("twitter-topic", 1, "#x")], start)
    land(folder, "b.parquet", [record("twitter-topic", 2, "plain")], start + 1)
    args = ["live", "--checkpoint", f"{base}/ck", "--files", folder, "--output", f"{base}/out",
            "--available-now", "--max-per-trigger", "1"]
    assert main(args) == 0
    msgs = {(r.batch_id, r.sink): r.value for r in read_messages(spark, f"{base}/out").collect()}
    assert msgs[(0, "popular-hashtag-topic")] == "#x|2\n#y|1\n"
    assert msgs[(1, "tweet-count-topic")] == "3"
    assert read_ledger(spark, f"{base}/ck").count() == 2
