import numpy as np
import pytest

from kontor.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, _id string"


def brute(rows):
    """Every anchor against every row, in plain Python."""
    whole = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for at, (anchor, a, label) in enumerate(whole):
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, other == label)
                        for n, (i, b, other) in enumerate(whole) if n != at and len(b) == len(a))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(n, i) for n, i, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(anchor, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(fits[:3])]
    return sorted(found)


def mined(spark, rows):
    table = spark.createDataFrame([(*r, "x", "x") for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, negatives.hard_negatives(table, lambda i: i % 5 == 0).collect()))


@pytest.fixture
def vectors():
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((6, 12))
    return [(i, (centres[i % 6] + pick.standard_normal(12) * pick.choice([0.1, 1])).tolist(), int(i % 6 // 2))
            for i in range(700)]


def test_equals_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 60)
    found = mined(spark, vectors)
    assert found and found == brute(vectors)


def test_odd_vectors(spark, vectors):
    same = [(1000 + i, vectors[0][1], i % 2) for i in range(300)]  # ties
    odd = [(2000, None, 1), (2005, [1.0, None], 1), (2010, [float("nan")], 1), (None, [1.0], 1), (2015, [2.0, 1.0], None),
           (2020, [float("inf"), 1.0], 1), (2025, [], 1), (2030, [0.0] * 12, 1), (2035, [1.0, 2.0], 1), (2036, [1.0, 2.5], 1),
           (2037, [1.0, 1.0], 0), (2040, [9e5] * 1 + [0.0] * 11, 1), (5, vectors[5][1], 2), (5, vectors[5][1], 2)]
    rows = vectors[:100] + same + odd
    assert mined(spark, rows) == brute(rows)
    assert mined(spark, [(0, [1e9], 1), (1, [1e9], 1), (2, [1e9], 0)]) == []
    assert mined(spark, []) == []


def test_bounds_hold_every_score():
    pick = np.random.default_rng(7)
    rows = np.floor(256 * pick.standard_normal((400, 6)) * pick.choice([0.01, 1, 100], (400, 1)))
    norms = np.linalg.norm(rows, axis=1)
    angles = negatives.angles_to(rows, norms, negatives._spread_out(rows[:50]))
    every = negatives.Rows(np.arange(400), np.arange(400), np.zeros(400), rows, angles, norms)
    for start in range(0, 400, 10):
        cell = every.pick(slice(start, start + 10))
        low, high = negatives.score_bounds(every, cell)
        score = negatives.scores(every, cell)
        assert (low <= score.min(axis=1)).all() and (score.max(axis=1) <= high).all()
