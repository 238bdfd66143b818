"""Hard negatives against brute force, on vectors that the tests make up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm.hard_negatives import angles_to, hard_negatives, integer_scores, score_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def brute_force(rows, is_anchor):
    """The definition, row by row."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in {r[0]: r for r in reversed(rows)}.values():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, v, other in rows if i != anchor)
        for s, positive, _ in [x for x in scored if x[2]][:5]:
            fits = [x for x in scored if not x[2] and -50 * s <= -100 * x[0] <= -95 * s][:3]
            out += [(anchor, positive, k + 1, i, -s, -n) for k, (n, i, _) in enumerate(fits)]
    return sorted(out)


def clustered(seed, rows, width=8):
    """Vectors around a few directions, of different lengths, with exact copies."""
    pick = np.random.default_rng(seed)
    middle = pick.normal(size=(6, width))
    which = pick.integers(0, 6, rows)
    points = (middle[which] + pick.normal(size=(rows, width)) * pick.choice([0, 0.05, 0.6], (rows, 1))) * pick.choice([0, 0.5, 1, 3], (rows, 1), p=[0.02, 0.38, 0.4, 0.2])
    return [(int(i), v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(points, (which + pick.integers(0, 2, rows)) % 5))]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = clustered(seed, 1500)
    rows += [(5001, None, 1, "x"), (5002, [1.0, None], 1, "x"), (5003, [float("nan")] * 8, 1, "x"), (None, [1.0] * 8, 1, "x"), (5050, [1.0] * 8, None, "x"), (5100, [0.5, 1.0], 2, "x"), rows[3], rows[50]]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 50 == 0)
    want = brute_force(rows, lambda i: i % 50 == 0)
    assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 100


def test_empty_tables_and_single_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(0, [1.0], 1, "x")], SCHEMA)
    assert hard_negatives(one, F.lit(True)).count() == 0


def test_bounds_hold_and_rule_chunks_out():
    rows = np.array([v for _, v, *_ in clustered(3, 900)]) * 256
    directions = rows[:6] / np.maximum(np.linalg.norm(rows[:6], axis=1), 1e-9)[:, None]
    angles, norms = angles_to(rows, directions)
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
    ruled_out = 0
    for at in range(0, 900, 30):
        chunk = order[at : at + 30]
        low, high = score_bounds(angles, norms, angles[chunk].min(axis=0), angles[chunk].max(axis=0), (norms[chunk].min(), norms[chunk].max()))
        scores = rows @ rows[chunk].T
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        ruled_out += (high < 0.5 * norms**2).sum()
    assert ruled_out > 900 * 30 / 5


def test_scores_beyond_exact_doubles():
    one, two = np.array([[2.0**40, 3.0]]), np.array([[2.0**20, 1.0], [2.0**60, 0.0]])
    assert integer_scores(one, two).tolist() == [[2**60 + 3, 2**63 - 1]]
