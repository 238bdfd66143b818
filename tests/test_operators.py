"""Operators against brute-force versions on small, hand-built inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tagstream.operators.batches import assign_batches, batch_records
from tagstream.operators.ranking import global_rank
from tagstream.operators.totals import resettable_total, running_sum

LOG_DDL = "batch_id long, batch_time timestamp, topic string, partition int, from_offset long, until_offset long"
T0 = dt.datetime(2026, 5, 4)


def make_log(spark, ranges):
    rows = [
        (b, T0 + dt.timedelta(seconds=10 * b), topic, p, lo, hi) for (b, topic, p, lo, hi) in ranges
    ]
    return spark.createDataFrame(rows, LOG_DDL)


def test_assign_batches_matches_brute_force(spark):
    rng = random.Random(11)
    ranges, cursor = [], {0: 100, 1: 5_000_000}
    for b in range(40):
        for p in (0, 1):
            # mostly narrow ranges, some empty, one very wide backlog range
            width = 0 if rng.random() < 0.2 else rng.randint(1, 30)
            if b == 25 and p == 1:
                width = 100_000
            ranges.append((b, "twitter-topic", p, cursor[p], cursor[p] + width))
            cursor[p] += width
    ranges.append((3, "twitter-topic", 0, 100, 150))  # a repeated log row is harmless only if identical
    ranges = [r for r in ranges if r != (3, "twitter-topic", 0, 100, 150)]
    ranges.append(ranges[5])  # an identical repeated log row
    log = make_log(spark, ranges)
    offsets = []
    for p, hi in cursor.items():
        lo = 100 if p == 0 else 5_000_000
        offsets += [(p, o) for o in rng.sample(range(lo - 5, hi + 5), min(400, hi - lo))]
    offsets += offsets[:30]  # repeated deliveries
    recs = spark.createDataFrame([("twitter-topic", p, o) for p, o in offsets], "topic string, partition int, offset long")
    got = {(r.partition, r.offset): r.batch_id for r in batch_records(recs, log).collect()}

    want = {}
    for p, o in set(offsets):
        hits = [b for (b, _, rp, lo, hi) in set(ranges) if rp == p and lo <= o < hi]
        assert len(hits) <= 1
        if hits:
            want[(p, o)] = hits[0]
    assert got == want
    left = assign_batches(recs.distinct(), log, how="left")
    assert left.count() == len(set(offsets))
    assert left.where(F.col("batch_id").isNull()).count() == len(set(offsets)) - len(want)


def test_running_sum_across_blocks(spark):
    rng = random.Random(5)
    vals = [rng.randint(0, 9) for _ in range(257)]
    df = spark.createDataFrame(list(enumerate(vals)), "i long, v long")
    got = [r.s for r in running_sum(df, "i", "v", "s", block=16).orderBy("i").collect()]
    acc, want = 0, []
    for v in vals:
        acc += v
        want.append(acc)
    assert got == want
    both = running_sum(df.withColumn("w", F.col("v") * 2), "i", {"v": "s", "w": "t"}, block=16)
    rows = both.orderBy("i").collect()
    assert [r.s for r in rows] == want and [r.t for r in rows] == [2 * x for x in want]


def test_resettable_total_matches_a_loop(spark):
    rng = random.Random(9)
    rows = [(i, rng.randint(0, 5), rng.random() < 0.1) for i in range(300)]
    df = spark.createDataFrame(rows, "batch_id long, n long, reset boolean")
    got = [r.total for r in resettable_total(df).orderBy("batch_id").collect()]
    total, want = 0, []
    for _, n, reset in rows:
        total = (0 if reset else total) + n
        want.append(total)
    assert got == want


def test_global_rank_is_a_total_order(spark):
    rng = random.Random(1)
    rows = [(f"#t{i}", rng.randint(1, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "hashtag string, n long").repartition(7)
    got = {r.hashtag: r.pos for r in global_rank(df, [F.col("n").desc(), F.col("hashtag")]).collect()}
    want = {h: i + 1 for i, (h, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_rank_within_groups_splits_a_hot_group(spark):
    from tagstream.operators.hashtags import rank_within

    rng = random.Random(2)
    rows = [(0, f"#h{i}", rng.randint(1, 50)) for i in range(3000)]  # one hot batch
    rows += [(b, f"#t{i}", rng.randint(1, 5)) for b in range(1, 40) for i in range(rng.randint(0, 8))]
    df = spark.createDataFrame(rows, "batch_id long, hashtag string, n long").repartition(5)
    got = {(r.batch_id, r.hashtag): r.pos for r in rank_within(df, "batch_id").collect()}
    want = {}
    for b in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == b), key=lambda r: (-r[2], r[1]))
        want.update({(b, h): i + 1 for i, (_, h, _) in enumerate(group)})
    assert got == want


def test_bucket_width_ignores_one_backlog_range(spark):
    from tagstream.operators.batches import bucket_bits, topic_ranges

    ranges, cursor = [], 0
    for b in range(200):
        width = 10_000_000 if b == 150 else 16  # the batch after a restart reads the backlog
        ranges.append((b, "twitter-topic", 0, cursor, cursor + width))
        cursor += width
    log = make_log(spark, ranges)
    bits = spark.range(1).select(bucket_bits(topic_ranges(log)).alias("b")).first().b
    assert bits == 4


def test_a_range_spanning_many_chunks_assigns_exactly(spark):
    rng = random.Random(4)
    ranges, cursor = [], 1_000
    for b in range(300):
        width = 5_000_000 if b == 200 else 16  # a backlog range over many expansion chunks
        ranges.append((b, "twitter-topic", 0, cursor, cursor + width))
        cursor += width
    log = make_log(spark, ranges)
    offsets = sorted(set(rng.randrange(990, cursor + 10) for _ in range(3000)))
    recs = spark.createDataFrame([("twitter-topic", 0, o) for o in offsets], "topic string, partition int, offset long")
    got = {r.offset: r.batch_id for r in batch_records(recs, log).collect()}
    want = {o: b for o in offsets for (b, _, _, lo, hi) in ranges if lo <= o < hi}
    assert got == want


def test_a_hot_partition_spreads_over_many_join_buckets(spark):
    from tagstream.operators.batches import assign_batches

    ranges, cursors = [], {0: 0, 1: 0, 2: 0}
    for b in range(100):
        for p, width in ((0, 300), (1, 15), (2, 15)):  # partition 0 gets most records
            ranges.append((b, "twitter-topic", p, cursors[p], cursors[p] + width))
            cursors[p] += width
    log = make_log(spark, ranges)
    recs = spark.createDataFrame(
        [("twitter-topic", p, o) for p, hi in cursors.items() for o in range(hi)],
        "topic string, partition int, offset long",
    )
    joined = assign_batches(recs, log)
    assert joined.count() == sum(cursors.values())
    hot_keys = joined.where("partition = 0").select("_bucket").distinct().count()
    assert hot_keys >= 100  # the hot partition's records land on many join keys, not one
