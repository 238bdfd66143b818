"""Ranges of read offsets, against sets of offsets."""

import random

import numpy as np

from tagstream.plans import jobs
from tagstream.streaming import offset_ranges as O
from tests.streams import land, record

TOPIC = "twitter-topic"


def plain(offsets):
    """Runs of successive offsets with their repeats, one offset at a time."""
    runs = []
    for offset in sorted(set(offsets)):
        if runs and runs[-1][1] == offset - 1:
            runs[-1][1] = offset
            runs[-1][2] += offsets.count(offset) - 1
        else:
            runs.append([offset, offset, offsets.count(offset) - 1])
    return runs


def test_ranges_do_not_depend_on_order_or_cuts():
    pick = random.Random(4)
    for _ in range(200):
        offsets = [pick.randrange(40) for _ in range(pick.randint(0, 80))]
        ranges, at = (np.zeros(0, np.int64),) * 3, 0
        while at < len(offsets):
            size = pick.randint(1, 20)
            part = np.array(offsets[at : at + size])
            assert O.known(ranges, part).tolist() == [x in offsets[:at] for x in part]
            ranges, at = O.with_offsets(ranges, part), at + size
        assert np.stack(ranges, axis=1).tolist() == plain(offsets)


def test_stream_of_many_files_and_a_restart(spark, tmp_path, monkeypatch):
    """Repeats within and across batches, offsets out of order, ranges that cross blocks, and a stop between two runs."""
    monkeypatch.setattr(O, "BLOCK_BITS", 3)
    pick = random.Random(9)
    order = [(p, x) for p in (0, 1) for x in range(60) if x % 23 != 7]
    order += pick.sample(order, 20)
    pick.shuffle(order)
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    parts = [order[i::6] for i in range(6)]
    for stop in (3, 6):
        for i in range(stop - 3, stop):
            land(f"{data}/tweet_records.parquet", f"part-{i}.parquet", [record(TOPIC, x, "#a", p) for p, x in parts[i]], 1_700_000_000 + i)
        found = jobs.landed_offset_ranges(spark, data, f"{work}/ranges", max_files=1).collect()
        read = [x for part in parts[:stop] for x in part]
        want = [(TOPIC, p, *run) for p in (0, 1) for run in plain([x for q, x in read if q == p])]
        assert sorted(tuple(r) for r in found) == want
    # The standing job counts each record once, though the files come in six batches.
    sent = jobs.live_hashtag_job(spark, data, f"{work}/live", max_files=1).where("sink = 'tweet-count-topic'").collect()
    totals = [int(r.value) for r in sorted(sent, key=lambda r: r.batch_id)]
    assert len(totals) > 3 and totals[-1] == len(set(order))
