"""What text steps hold in memory, on texts that the tests make up."""

import tracemalloc

import pyarrow as pa

from tagstream.llm.tables import pass_small_batches
from tagstream.llm.words import split_words, text_blocks


def test_workers_hold_little_for_many_texts():
    column = pa.array([f"word{i} and more words " * 100 for i in range(3000)])
    tracemalloc.start()
    found = sum(len(split_words(block).hashes) for block in text_blocks(column))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found == 3000 * 400
    assert most < 45 << 20


def test_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        for given, kept in (("10000", 1000), ("0", 1000), ("300", 300)):
            spark.conf.set(name, given)
            pass_small_batches(spark)
            sizes = spark.range(0, 2500, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long")
            assert max(r.n for r in sizes.collect()) == kept
    finally:
        spark.conf.set(name, before)
