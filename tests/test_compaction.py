"""Compaction stopped at each step, read without the library."""

import glob

import pytest
from pyspark.sql import functions as F

from tagstream.sinks import compaction
from tagstream.sinks.writers import write_batch_blocks, write_by_batch

TABLE = "compaction_test_counts"


@pytest.fixture()
def table(spark):
    spark.sql(f"DROP TABLE IF EXISTS {TABLE}")
    yield TABLE
    spark.sql(f"DROP TABLE IF EXISTS {TABLE}")


def counts(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, hashtag string, n long")


def read(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("batch_id", "hashtag", "n").collect())


def test_each_batch_once_after_reruns_and_crashes(spark, table, tmp_path, monkeypatch):
    store, compacted = str(tmp_path / "store"), str(tmp_path / "compacted")
    first = [(b, f"#t{k}", k) for b in range(40) for k in range(3)]
    write_by_batch(counts(spark, first), store)
    compaction.compact_store(spark, store, compacted, table)
    assert read(spark, table) == sorted(first)
    assert len(glob.glob(f"{store}/*/*.parquet")) >= 40
    assert len(glob.glob(f"{compacted}/*/*.parquet")) <= 8

    write_by_batch(counts(spark, [(3, "#new", 9), (40, "#t0", 1)]), store)
    want = sorted([r for r in first if r[0] != 3] + [(3, "#new", 9), (40, "#t0", 1)])
    with monkeypatch.context() as broken:  # the compaction ends while it writes
        broken.setattr(compaction, "newest_batches", lambda rows: rows.withColumn("n", F.raise_error(F.lit("lost")).cast("long")))
        with pytest.raises(Exception, match="lost"):
            compaction.compact_store(spark, store, compacted, table)
    assert read(spark, table) == sorted(first)
    with monkeypatch.context() as broken:  # it ends between writing and publishing
        broken.setattr(compaction, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compaction.compact_store(spark, store, compacted, table)
    assert read(spark, table) == sorted(first)
    for _ in range(2):  # the second time changes nothing
        folder = compaction.compact_store(spark, store, compacted, table)
        assert read(spark, table) == want
        assert sorted(tuple(r)[:3] for r in spark.read.parquet(folder).collect()) == want


def test_only_new_writes_need_to_be_in_the_store(spark, table, tmp_path):
    """After a compaction the job may start a new store; the table's rows stay unless a batch was written again."""
    write_by_batch(counts(spark, [(1, "#a", 1), (2, "#b", 2)]), str(tmp_path / "one"))
    compaction.compact_store(spark, str(tmp_path / "one"), str(tmp_path / "compacted"), table)
    write_by_batch(counts(spark, [(2, "#c", 3)]), str(tmp_path / "two"))
    compaction.compact_store(spark, str(tmp_path / "two"), str(tmp_path / "compacted"), table)
    assert read(spark, table) == [(1, "#a", 1), (2, "#c", 3)]
    compaction.compact_store(spark, str(tmp_path / "none yet"), str(tmp_path / "compacted"), table)
    assert read(spark, table) == [(1, "#a", 1), (2, "#c", 3)]
    with pytest.raises(ValueError):
        compaction.compact_store(spark, str(tmp_path / "none"), str(tmp_path / "x"), f"{table}_absent")


def test_stores_written_in_blocks(spark, table, tmp_path):
    """A store with a folder for each block of batches is compacted to the same columns."""
    write_batch_blocks(counts(spark, [(b, "#a", 1) for b in range(9)]), str(tmp_path / "store"), 4)
    write_batch_blocks(counts(spark, [(5, "#b", 2)]), str(tmp_path / "store"), 4)
    compaction.compact_store(spark, str(tmp_path / "store"), str(tmp_path / "compacted"), table)
    assert spark.table(table).columns == ["batch_id", "hashtag", "n", "_run"]
    assert read(spark, table) == sorted([(b, "#a", 1) for b in range(9) if b != 5] + [(5, "#b", 2)])
