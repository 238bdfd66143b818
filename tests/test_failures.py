"""Jobs give the same result when a task fails once and is retried.

A task that dies on its first attempt stands in for a lost executor: the
retry recomputes the partition from lineage or from a checkpoint.
"""

import tempfile

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.operators.ranking import global_rank
from tagstream.sinks.writers import read_batch_blocks, write_batch_blocks


@F.pandas_udf(T.LongType())
def fails_first_attempt(values: pd.Series) -> pd.Series:
    ctx = TaskContext.get()
    if ctx.attemptNumber() == 0 and ctx.partitionId() == 1:
        raise RuntimeError("task lost on first attempt (made up for the test)")
    return values


def test_block_write_survives_a_failed_task(spark):
    path = tempfile.mkdtemp(prefix="fail-write-") + "/t"
    rows = spark.range(0, 5000, numPartitions=4).select(
        F.col("id").alias("batch_id"), fails_first_attempt(F.col("id")).alias("v")
    )
    write_batch_blocks(rows, path)
    write_batch_blocks(rows.where("batch_id % 7 = 0"), path)  # a partial rerun
    back = read_batch_blocks(spark, path, ["batch_id", "v"])
    assert back.count() == 5000
    assert back.select("batch_id").distinct().count() == 5000
    assert back.where("batch_id != v").count() == 0


def test_rank_after_checkpoint_survives_a_failed_task(spark):
    df = spark.range(0, 3000, numPartitions=6).select(
        F.concat(F.lit("#t"), F.col("id").cast("string")).alias("hashtag"),
        (F.col("id") % 37).alias("n"),
    )
    ranked = global_rank(df, [F.col("n").desc(), F.col("hashtag")])
    flaky = ranked.repartition(4).withColumn("pos", fails_first_attempt(F.col("pos")))
    got = {r.hashtag: r.pos for r in flaky.collect()}
    rows = [(f"#t{i}", i % 37) for i in range(3000)]
    want = {h: i + 1 for i, (h, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
