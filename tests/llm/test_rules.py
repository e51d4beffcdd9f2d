import random
import re

import numpy as np

from kontor.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    """The counts by definition."""
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def texts():
    pick = random.Random(3)
    made = [None, "", " \n ", "a b c d e f g h i", "x " * 9, "été  über\x85 \x1c & 漢字", "one\n\none \none\n", "#\n" * 40]
    for _ in range(40):
        line = " ".join(pick.choices(["ein", "two", "três", "vier", "|"], k=pick.randint(1, 12)))
        made.append(pick.choice(["\n", " ", "\t"]).join(pick.choice([line, "two two"]) for _ in range(pick.randint(1, 9))))
    return made


def test_counts_equal_brute_force():
    for text in texts():
        assert rules.measure(None if text is None else text.encode())[0] == brute(text), text


def test_runs_that_share_a_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(rules, "_WEIGHTS", np.zeros(8, np.uint64))
    text = " ".join(map(str, range(30))) + " 0 1 2 3 4 5 6 7"
    assert rules.measure(text.encode())[0] == brute(text)


def test_trees_learn_and_keep_directions():
    pick = np.random.default_rng(5)
    rows = pick.random((3000, 3))
    labels = ((rows[:, 0] < 0.5) & (rows[:, 1] > 0.3)) ^ (pick.random(3000) < 0.05)
    directions = np.array([-1, 1, 0])
    trees = rules.BoostedTrees.fit(rows[:2000], labels[:2000].astype(float), directions)
    assert ((trees.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.9
    for feature in (0, 1):
        steps = np.repeat(pick.random((200, 1, 3)), 50, axis=1)
        steps[:, :, feature] = np.linspace(-1, 2, 50)
        scores = trees.score(steps.reshape(-1, 3)).reshape(200, 50)
        assert (np.diff(scores, axis=1) * directions[feature] >= 0).all()


def test_trees_without_or_with_one_label():
    nothing = rules.BoostedTrees.fit(np.zeros((0, 2)), np.zeros(0), np.zeros(2))
    assert nothing.score(np.zeros((4, 2))).tolist() == [0.5] * 4
    assert (rules.BoostedTrees.fit(np.ones((50, 2)), np.ones(50), np.zeros(2)).score(np.ones((4, 2))) > 0.9).all()


def test_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = rules.checked_documents(spark, folder).toPandas()
    assert sorted(found.doc_id) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert not (found.kept & found.base_failed).any()
    apart = rules.check_texts(docs.filter("doc_id % 4 = 0"), rules.learn(docs, labels.filter("doc_id % 4 > 0"))).toPandas()
    apart = apart.merge(labels.toPandas(), on="doc_id")
    assert ((apart.score >= rules.THRESHOLD) == apart.quality).mean() > 0.95


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (1, None), (2, ""), (None, "word " * 300_000), (3, " ".join(map(str, range(25))))])
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 7), (99, 1)], "doc_id long, quality int")
    found = rules.check_texts(docs, rules.learn(docs, labels)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.base_failed) for r in found) == [
        (0, 300_000, True), (1, 0, True), (1, 0, True), (2, 0, True), (3, 25, False)]
    assert rules.check_texts(docs.limit(0), rules.learn(docs, labels.limit(0))).collect() == []
