import pytest

from tagstream.llm.near_dedup import near_duplicate_classes
from tagstream.llm.tables import Workspace

TEXT = " ".join(f"word{i}" for i in range(80))
DOCS = [(1, TEXT), (2, TEXT + " end"), (3, TEXT), (4, "some words of another text"), (5, None), (None, TEXT)]
CLASSES = [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (None, 1)]


@pytest.mark.parametrize("times", [1, 2])
def test_bands_and_shingles_are_shuffled_once_at_most(spark, monkeypatch, times):
    plans, store = {}, Workspace.store

    def stored(self, df, name):
        plans.setdefault(name, []).append(df._jdf.queryExecution().executedPlan().toString())
        return store(self, df, name)

    monkeypatch.setattr(Workspace, "store", stored)
    found = near_duplicate_classes(spark.createDataFrame(DOCS * times, "doc_id long, text string"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, CLASSES * times))
    assert plans["shared-bands"][0].count("Exchange") == 1 and "Join" not in plans["shared-bands"][0]
    # Only where rows are repeated do shingles need a shuffle of their own.
    assert ["Exchange" in plan.split("MapInArrow")[0].split("Scan")[0] for plan in plans["shingles"]] == [False, True][:times]
