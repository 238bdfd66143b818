"""Stream jobs give the same result for a one-file table and for a folder of part files."""

import os
import shutil

import pytest

from tagstream.plans import jobs


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("folder-tables"))
    for name in ("tweet_records", "reset_records"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    shutil.copy(os.path.join(sf001, "batch_offsets.parquet"), out)
    return out


@pytest.mark.parametrize("job", [jobs.live_tweet_total, jobs.live_hashtag_totals, jobs.event_time_hashtag_counts, jobs.live_hashtag_job, jobs.resettable_live_job])
def test_part_files_read_like_one_file(spark, sf001, folder_tables, job):
    one, many = job(spark, sf001), job(spark, folder_tables)
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))
    assert one.count() > 0
