"""The range-split scan against a brute-force per-key scan on small, skewed rows."""

import random

import pytest

from kontor.operators.scan import exclusive_scan


def brute(rows):
    out = {}
    by_key = {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        prev = by_key.setdefault(k, [])
        vals = [p for p in prev if p is not None]
        out[(k, o)] = (len(prev), max(vals) if vals else None, prev[-1] if prev else None, sum(vals))
        prev.append(v)
    return out


@pytest.mark.parametrize("parts", [7, None])
def test_scan_matches_brute_force_with_hot_key(spark, parts):
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        # one key holds about a third of the rows
        k = "hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 40)}"
        v = None if rnd.random() < 0.1 else rnd.randint(-50, 10_000)
        rows.append((k, i, v))
    df = spark.createDataFrame(rows, "k string, o long, v long").repartition(5)
    got = exclusive_scan(df, "k", ["o"], {"n": ("count", None), "mx": ("max", "v"), "prev": ("last", "v"), "s": ("sum", "v")},
                         num_partitions=parts)
    expect = brute(rows)
    result = got.collect()
    assert len(result) == len(rows)
    for r in result:
        assert (r.n, r.mx, r.prev, r.s) == expect[(r.k, r.o)], r


def test_scan_global_sequence(spark):
    df = spark.range(0, 1000).selectExpr("id as o", "id * 2 as v")
    got = exclusive_scan(df, None, ["o"], {"n": ("count", None)}, num_partitions=4)
    assert all(r.n == r.o for r in got.collect())
