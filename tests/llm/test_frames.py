import random

import pyarrow as pa
from pyspark.sql import functions as F

from kontor.llm import frames


def test_components_of_chains_stars_and_pairs(spark):
    pick = random.Random(5)
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    pairs = [(200 + 2 * i, 201 + 2 * i) for i in range(20)]
    links = [(a, b) if pick.random() < 0.5 else (b, a) for a, b in chain + star + pairs + [(7, 7), (0, 1)]]
    found = frames.components(spark.createDataFrame(links, "a long, b long")).collect()
    sets = {}
    for r in found:
        sets.setdefault(r.root, set()).add(r.node)
    expected = [set(range(61)), set(range(100, 160))] + [{a, b} for a, b in pairs]
    assert sorted(map(sorted, sets.values())) == sorted(map(sorted, expected))


def test_no_links_give_no_components(spark):
    assert frames.components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_running_total_with_a_hot_group(spark):
    rows = [(i % 10 // 9, i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "g long, o long, n long").repartition(6)
    found = frames.running_total(df, "g", ["o"], "n", "before").collect()
    for r in found:
        assert r.before == sum(n for g, o, n in rows if g == r.g and o < r.o)
    assert len(found) == len(rows)


def test_groups_reach_across_batches():
    batches = [pa.RecordBatch.from_pydict({"k": pa.array(k, pa.int64()), "v": pa.array(v, pa.int64())})
               for k, v in (([1, 1, 2], [0, 1, 2]), ([], []), ([2, 2], [3, 4]), ([2, 3, 4, 4, 5], [5, 6, 7, 8, 9]), ([5], [10]))]
    found = [(g["k"][0].as_py(), g["v"].to_pylist()) for g in frames.sorted_groups(batches, "k")]
    assert found == [(1, [0, 1]), (2, [2, 3, 4, 5]), (4, [7, 8]), (5, [9, 10])]


def test_rows_meet_their_group_whatever_the_way(spark, monkeypatch):
    rows = spark.range(50).select("id", (F.col("id") % 3).alias("k"))
    groups = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k long, name string")
    expected = sorted((i, "abc"[i % 3]) for i in range(50))
    for limit in (100, 1):
        monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
        assert sorted((r.id, r.name) for r in frames.join_few(rows, groups, "k", "id").collect()) == expected
