import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kontor.llm import mixing


def slow_targets(sizes, share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        target = {s: most * sizes[s] for s in full} | {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def texts():
    pick = random.Random(4)
    rows = [(i, " ".join(["w"] * int(pick.paretovariate(1.2) * 5)), pick.choice(["a", "b", "b", "b", "B", "é", None]))
            for i in range(900)]
    return rows + [(2000, None, "a"), (2001, "", "empty"), (2002, "w " * 30, "one"), (2003, "w " * 3_000, "b")]


def test_targets_and_taken_words(documents):
    rows = texts()
    mixed = mixing.mix(documents(rows)).select("doc_id", "source", "mix.*").collect()
    assert len(mixed) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    expected = slow_targets(dict(sizes))
    for r in mixed:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - expected[r.source]) < 1e-6 * max(1, r.target)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= max(0.02 * target, 30)


def test_reruns_agree_whatever_the_partitions(documents):
    rows = texts()
    runs = [sorted(tuple(r) for r in mixing.mix(documents(rows).repartition(n)).select("doc_id", "mix.copies").collect())
            for n in (1, 5)]
    assert runs[0] == runs[1]


def test_preference_changes_how_often_documents_are_taken(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"),
                                    (F.col("id") % 2 * 3 + 1).alias("liking"))
    mixed = mixing.mix(rows, size=F.lit(10), preference=F.col("liking"), share=0.2).filter("mix.copies > 0").collect()
    counts = Counter(r.liking for r in mixed)
    assert len(mixed) == 800
    assert 3.2 < counts[4] / counts[1] < 4.8


def test_sample_repeats_documents(documents):
    docs = documents([(1, "a b c", "x"), (2, "d", "x"), (2, "d", "x")])
    left = mixing.sample_to_weights(docs)
    assert left.schema == docs.schema
    assert 6 <= sum(len(r.text.split()) for r in left.collect()) <= 8
    assert mixing.mix(documents([])).count() == 0
