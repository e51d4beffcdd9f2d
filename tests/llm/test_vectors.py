import math

import numpy as np
import pytest
from pyspark.sql import types as T

from kontor.llm import vectors

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                       T.StructField("kept", T.StringType())])


def clustered(count=300, size=16):
    pick = np.random.default_rng(9)
    centres = pick.standard_normal((12, size))
    near = centres[pick.integers(0, 12, count)] + 0.14 * pick.standard_normal((count, size))
    return np.vstack([near, pick.standard_normal((60, size)), near[:5], near[:1], near[:1]]).astype(np.float32)


def slow_links(rows, cosine):
    unit = rows.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    return near


@pytest.mark.parametrize("chunk", [1024, 20])
def test_links_are_exact_and_nearly_complete(spark, monkeypatch, chunk):
    monkeypatch.setattr(vectors, "CHUNK", chunk)
    monkeypatch.setattr(vectors, "BUCKET", 16)
    rows = clustered()
    found = vectors.linked_vectors(spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], SCHEMA)).collect()
    near = slow_links(rows, 0.95)
    assert len(found) == len(rows) and near.sum() > 1000
    assert all(r.n_links <= near[r.vec_id].sum() for r in found)
    assert sum(r.n_links for r in found) >= 0.97 * near.sum()
    least = np.arange(len(rows))
    for _ in rows:
        least = np.minimum(least, np.where(near, least[None, :], len(rows)).min(axis=1))
    assert np.mean([r.component_id == least[r.vec_id] for r in found]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_enough_tables_for_the_recall():
    for count in (10, 10 ** 6, 10 ** 10):
        tables, bits = vectors.tables_and_bits(count, 0.95)
        assert 1 - (1 - (1 - math.acos(0.95) / math.pi) ** bits) ** tables >= vectors.RECALL


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 1.0]),
            (9, [1.0, 2.0, 0.0]), (10, [-1.0, -2.0]), (0, [1e-30, 2e-30]), (11, None), (None, [5.0, -5.0]), (12, [3e38, -3e38])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in
             vectors.linked_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}
    assert {i: found[i] for i in (0, 1, 2)} == {0: (2, 0), 1: (2, 0), 2: (2, 0)}
    assert all(found[i] == (0, i) for i in (3, 4, 5, 6, 7, 8, 9, 10, 11))
    assert found[None] == (1, 12) and found[12] == (1, 12)
    assert vectors.linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
