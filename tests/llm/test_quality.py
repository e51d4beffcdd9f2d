import random

import numpy as np
from pyspark.sql import functions as F

from kontor.llm import quality


def corpus(spark, count=400):
    """Invented texts: every third is a table of symbols or one word again and again."""
    pick = random.Random(6)
    parts = ["ra", "te", "lo", "mi", "sun", "ver", "ka", "ne"]
    rows = []
    for i in range(count):
        words = ["".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(pick.randint(30, 120))]
        good = i % 3 > 0
        text = " ".join(words) if good else (" | ".join(words) if i % 2 else " ".join(words[:1] * 80))
        rows.append((i, text, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_texts_are_told_apart(spark):
    rows = corpus(spark)
    model = quality.learn(rows, rows.filter("doc_id % 4 > 0"))
    found = rows.filter("doc_id % 4 = 0").select("quality", quality.score(spark, model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_vote_equals_a_plain_search():
    pick = np.random.default_rng(1)
    rows, labels = pick.random((60, 20)).astype(np.float32), pick.integers(0, 2, 60)
    model = quality.NeighbourVote.fit(rows, labels)
    queries = pick.random((7, 20)).astype(np.float32)
    for query, found in zip(queries, model.score(queries, block=3)):
        latent = query @ model.basis
        cosines = model.vectors @ (latent / np.linalg.norm(latent))
        near = np.argsort(-cosines)[:quality.NEIGHBOURS]
        weight = np.maximum(cosines[near], 0).astype(np.float64) ** 8
        assert abs(found - (weight * labels[near]).sum() / weight.sum()) < 1e-4


def test_odd_texts_and_labels(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 7), (99, 1)], "doc_id long, quality int")
    docs = documents([(1, "plain words here"), (2, "## ## ## ##"), (3, None), (4, ""), (5, "ab"), (6, "long " * 60_000)])
    model = quality.learn(docs, labels)
    assert sorted(model.labels) == [0, 1]
    found = docs.select("doc_id", quality.score(spark, model, F.col("text")).alias("s")).collect()
    assert len(found) == 6 and all(0 <= r.s <= 1 for r in found)
    assert {r.s for r in found if r.doc_id in (3, 4, 5)} == {0.5}
    untaught = quality.learn(docs, labels.limit(0))
    assert {r.s for r in docs.select(quality.score(spark, untaught, F.col("text")).alias("s")).collect()} == {0.5}


def test_query_and_stage(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = quality.document_quality(spark, folder).toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    apart = found[found.held_out].merge(labels, on="doc_id")
    assert (apart.predicted == apart.quality).mean() > 0.9
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = quality.keep_good(spark, docs, folder)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(found[found.predicted == 1].doc_id)
