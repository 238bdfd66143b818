"""Groups of similar sets against all pairs, on sets that the tests make up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm import set_groups
from tagstream.llm.tables import Workspace


def groups_by_all_pairs(sets, candidates, percent):
    label = {node: node for node in sets}
    for a, b in candidates:
        if label[a] != label[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {n: low if g == high else g for n, g in label.items()}
    return label


@pytest.mark.parametrize("block", [7, 4096])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    """Twelve families around the threshold; with small blocks too, so that families are dealt to many tasks."""
    monkeypatch.setattr(set_groups, "_QUERIES", block)
    monkeypatch.setattr(set_groups, "_MEMBERS", block)
    pick = random.Random(8)
    sets, families = {}, []
    for _ in range(12):
        base = pick.sample(range(400), pick.randint(1, 60))
        families.append(range(len(sets), len(sets) + 30))
        for node in families[-1]:
            sets[node] = {x for x in base if pick.random() > 0.12} | set(pick.sample(range(400, 500), pick.randint(0, 4))) or {base[0]}
    pairs = [(family[3], node) for family in families for node in family if node != family[3]]
    items = spark.createDataFrame([(node, sorted(own)) for node, own in sets.items()], "node long, items array<int>")
    found = set_groups.linked_sets(spark.createDataFrame(pairs, "leader long, node long"), items, 80, Workspace(spark, "test")).collect()
    want = groups_by_all_pairs(sets, [(a, b) for family in families for a in family for b in family if a < b], 80)
    assert {node: dict(map(tuple, found)).get(node, node) for node in sets} == want
    assert 50 < len(set(want.values())) < 330


def hashed_sets(pick, sizes):
    """For each size, a set of random numbers, and others that lack and add a few."""
    hashes = lambda n: {pick.getrandbits(64) for _ in range(n)}
    sets = []
    for size in sizes:
        base = hashes(size)
        sets.append(base)
        for changed in (0.02, 0.05, 0.08, 0.1, 0.3):
            sets.append({x for x in base if pick.random() > changed} | hashes(round(changed * size)) or hashes(1))
    return sets


def test_sketches_miss_no_similar_sets():
    sets = hashed_sets(random.Random(4), [1, 5, 40, 63, 64, 65, 130, 500, 1020, 1030, 4000])
    sketches = [set_groups.sketch(np.array(sorted(own), np.uint64)) for own in sets]
    sizes = np.array([len(own) for own in sets])
    possible = set_groups.can_be_similar((sketches, sketches), (sizes, sizes), 85)
    similar = np.array([[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets])
    assert not (similar & ~possible).any()
    assert len(sets) < similar.sum() <= possible.sum() < 1.3 * similar.sum()


@pytest.mark.parametrize("block", [7, 4096])
def test_one_candidate_group_is_split_without_losing_links(spark, monkeypatch, block):
    """Ten families that all have one leader; with small blocks too, so that the group is dealt to many tasks."""
    monkeypatch.setattr(set_groups, "_QUERIES", block)
    monkeypatch.setattr(set_groups, "_MEMBERS", block)
    sets = dict(enumerate(hashed_sets(random.Random(6), range(60, 160, 10))))
    signed = {node: np.array(sorted(own), np.uint64) for node, own in sets.items()}
    work = Workspace(spark, "test")
    pairs = spark.createDataFrame([(20, node) for node in sets if node != 20], "leader long, node long")
    sketches = [(node, len(own), set_groups.sketch(own).view(np.int64).tolist()) for node, own in signed.items()]
    split = work.store(set_groups.possible_pairs(pairs, spark.createDataFrame(sketches, "node long, size long, sketch array<long>"), 80, work), "split")
    items = spark.createDataFrame([(node, own.view(np.int64).tolist()) for node, own in signed.items()], "node long, items array<long>")
    found = dict(map(tuple, set_groups.linked_sets(split, items, 80, work).collect()))
    want = groups_by_all_pairs(sets, [(a, b) for a in sets for b in sets if a < b], 80)
    assert {node: found.get(node, node) for node in sets} == want
    assert 10 < len(set(want.values())) < 40
    assert all(a // 6 == b // 6 for a, b in split.collect())


def test_only_wanted_texts_are_read_again(spark):
    docs = [(i, f"text {i}") for i in range(400)] + [(7, "text 7"), (None, "no id"), (8, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")
    nodes = docs.where("doc_id in (7, 30) or doc_id is null").distinct().select(F.coalesce("doc_id", F.lit(-1)).alias("node"), F.col("text_key").alias("key"), F.col("doc_id").alias("least_id"))
    found = set_groups.texts_of(docs, nodes)
    assert sorted(map(tuple, found.collect())) == [(-1, "no id"), (7, "text 7"), (7, "text 7"), (30, "text 30")]
