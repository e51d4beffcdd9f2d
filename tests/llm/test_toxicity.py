import random

import numpy as np

from kontor.llm import toxicity


def corpus(spark, count=600):
    """Invented texts; "zark" words stand for insults, and half of the insulting texts also threaten ("grulk")."""
    pick = random.Random(8)
    rows = []
    for i in range(count):
        words = [pick.choice(["lorem", "ipsum", "dolor", "amet", "tempor", "magna"]) for _ in range(40)]
        insult = pick.random() < 0.3
        threat = insult and pick.random() < 0.5
        for said, mark in ((insult, "zark"), (threat, "grulk")):
            if said:
                words.insert(pick.randrange(40), mark + pick.choice(["en", "ist", "a"]))
        rows.append((i, " ".join(words), int(insult), int(threat)))
    return spark.createDataFrame(rows, "doc_id long, text string, insult int, threat int")


def test_held_out_texts_are_caught(spark):
    rows = corpus(spark)
    chain = toxicity.learn(rows, rows.filter("doc_id % 3 > 0"), ["insult", "threat"])
    found = toxicity.toxicity(rows.filter("doc_id % 3 = 0"), chain).toPandas().merge(
        rows.toPandas(), on="doc_id", suffixes=("", "_true"))
    for name in ("insult", "threat"):
        assert (found[name] == (found[f"{name}_true"] == 1)).mean() > 0.97


def test_later_models_read_earlier_ones():
    pick = np.random.default_rng(2)
    rows = pick.random((300, 3))
    labels = np.column_stack([rows[:, 0] > 0.5, rows[:, 0] > 0.5]).astype(int)
    chain = toxicity.Chain.fit(["a", "b"], {"x": 0, "y": 1, "z": 2}, rows, labels)
    assert [len(w) for w in chain.weights] == [4, 5]
    assert chain.weights[1][3] > 1


def test_odd_texts_and_labels(spark, documents):
    docs = documents([(1, "fine words"), (2, "zark"), (3, None), (4, ""), (4, ""), (5, "long " * 60_000)])
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, None), (None, 1), (77, 1)], "doc_id long, toxic int")
    found = toxicity.toxicity(docs, toxicity.learn(docs, labels, ["toxic"])).collect()
    assert len(found) == 6 and all(0 <= r.toxic_score <= 1 for r in found)
    assert len({r.toxic_score for r in found if r.doc_id in (3, 4)}) == 1
    untaught = toxicity.learn(docs, labels.limit(0), ["toxic"])
    assert toxicity.toxicity(docs, untaught).count() == 6
