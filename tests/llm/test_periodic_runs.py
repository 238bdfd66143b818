"""Periodic runs against a plain search over all periods, on words that the tests make up."""

import random

import numpy as np

from tagstream.llm.periodic_runs import periodic_runs, run_summaries, word_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, q, stop) for (start, stop), q in found.items())


def repetitive(pick):
    words = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.randint(0, 150))]
    for _ in range(pick.randint(0, 4) if words else 0):
        at, length = pick.randrange(len(words)), pick.randint(1, 12)
        words[at:at] = words[at : at + length] * pick.randint(1, 12)
    return words * pick.choice([1, 1, 1, 4])


def test_runs_equal_a_plain_search():
    pick, runs = random.Random(5), 0
    for _ in range(400):
        texts = [repetitive(pick) for _ in range(pick.randint(1, 4))]
        ends = np.cumsum([len(t) for t in texts])
        want = [(s + at, q, e + at) for t, at in zip(texts, [0, *ends[:-1]]) for s, q, e in plain_runs(t)]
        got = word_runs(np.array([w for t in texts for w in t], np.int64), ends)
        assert [(s, q, e) for s, e, q in got.T.tolist()] == want
        runs += len(want)
    assert runs > 500


def test_one_word_over_and_over_is_fast():
    assert word_runs(np.zeros(300_000, np.int64), np.array([300_000])).T.tolist() == [[0, 300_000, 1]]
    assert word_runs(np.arange(300_000) % 11, np.array([300_000])).T.tolist() == [[0, 300_000, 11]]


def test_odd_rows(spark):
    loop = "so " + "a b\tc\n" * 9 + "end"
    rows = [(1, loop, "x"), (1, loop, "x"), (None, loop, None), (2, None, "x"), (3, "", "x"), (4, " \n ", "x"), (5, "A a " * 6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs(docs)
    got = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect()}
    run = ((1, 27, 3),)
    assert got == {(1, 29, run, "so a b c end"), (None, 29, run, "so a b c end"), (2, 0, (), ""), (3, 0, (), ""), (4, 0, (), ""), (5, 12, (), "A a " * 5 + "A a")}
    first = run_summaries(found).where("doc_id = 1").first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 1, 27, 3, 9000)
    assert found.count() == 7
    assert run_summaries(periodic_runs(docs.limit(0))).count() == 0
