"""The shingle join against all pairs, on texts that the tests make up."""

import random
import re

import pytest

from tagstream.llm import shingle_join
from tagstream.llm.shingle_join import similar_document_groups

SCHEMA = "doc_id long, text string, size long, label string"


def brute_force(rows):
    """Groups by comparing all pairs of sets."""
    sets = {}
    for doc, text, *_ in rows:
        words = [w for w in re.split("[\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return sorted((doc, len(own), group[doc]) for doc, own in sets.items())


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def families(seed):
    """Chains of edits, copies around one text near the threshold, a passage that many share, and short texts."""
    pick = random.Random(seed)
    prose = lambda n: [f"w{pick.randrange(3000)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        base = prose(pick.randint(20, 200))
        texts += [edited(pick, base, pick.randint(0, len(base) // 60 + 1)) for _ in range(pick.randint(2, 14))]
    chain = prose(150)
    for _ in range(15):
        chain = edited(pick, chain, 2).split(" ")
        texts.append(" ".join(chain))
    crowd = prose(120)
    texts += [edited(pick, crowd, pick.randint(1, 4)) for _ in range(120)]
    passage = prose(60)
    texts += [" ".join(passage + prose(pick.randint(0, 40))) for _ in range(60)]
    texts += [" ".join(pick.choice(["a", "b", "C", "c"]) for _ in range(pick.randint(1, 5))) for _ in range(60)]
    pick.shuffle(texts)
    return [(i, t, None, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_all_pairs(spark, seed):
    rows = families(seed)
    got = similar_document_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    want = brute_force(rows)
    assert sorted(map(tuple, got)) == want
    assert 20 < len({g for *_, g in want}) < len(want) - 60


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One  two"), (5, "one\ttwo"), (5, "one\ttwo"), (None, "one two"), (None, "alone"), (None, None), (6, "one two three")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = sorted(map(tuple, similar_document_groups(docs).collect()), key=str)
    want = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (5, 1, 4), (None, 1, 4), (None, 1, None), (None, 0, None), (6, 1, 6)]
    assert got == sorted(want, key=str)
    assert similar_document_groups(docs.limit(0)).count() == 0


def test_texts_with_a_few_common_shingles_are_not_compared(spark, monkeypatch):
    """Forty pairs of near copies; one text of each pair shares a made-up phrase with one of the next pair."""
    pick = random.Random(5)
    prose = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    phrases, rows = [prose(13) for _ in range(41)], []
    for i in range(40):
        base = prose(280)
        rows += [(2 * i, " ".join(phrases[i] + base + phrases[i + 1]), 1, "x"), (2 * i + 1, edited(pick, base, 2), 1, "x")]
    compared = []

    def linked_sets(pairs, *others):
        compared.extend(map(tuple, pairs.collect()))
        return real(pairs, *others)

    real = shingle_join.linked_sets
    monkeypatch.setattr(shingle_join, "linked_sets", linked_sets)
    got = similar_document_groups(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)
    assert len({r.component_id for r in got}) == 40
    assert len(compared) == 40 and all(a // 2 == b // 2 for a, b in compared)


def test_texts_of_the_same_passages_are_compared_only_with_their_copies(spark, monkeypatch):
    """Twenty texts put together from made-up passages, of which a rare one is in all of them; four have a near copy."""
    pick = random.Random(9)
    prose = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    rare, passages, rows = prose(40), [prose(60) for _ in range(12)], []
    fill = [(200 + i, " ".join(passage + prose(60)), 1, "x") for i, passage in enumerate(passages * 4)]
    for i in range(20):
        words = rare + sum(pick.sample(passages, 6), [])
        rows.append((i, " ".join(words), 1, "x"))
        if i < 4:
            rows.append((100 + i, edited(pick, words, 2), 1, "x"))
    rows = sorted(rows) + fill
    compared = []

    def linked_sets(pairs, *others):
        compared.extend(map(tuple, pairs.collect()))
        return real(pairs, *others)

    real = shingle_join.linked_sets
    monkeypatch.setattr(shingle_join, "linked_sets", linked_sets)
    got = similar_document_groups(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)
    assert len({r.component_id for r in got}) == 20 + len(fill)
    # Rows are numbered in order: the copies follow the twenty texts.
    assert {frozenset(pair) for pair in compared} == {frozenset((i, 20 + i)) for i in range(4)}
