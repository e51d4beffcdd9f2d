"""Toxicity scores by a chain of linear classifiers.

Categories are predicted one after the other. Each classifier reads how much of a text
its telling marks make up, and what the classifiers before it said, so that a category
which often goes with an earlier one profits from it. In training, what the earlier ones
said of a text comes from models that had not seen it (out-of-fold), as they would
otherwise look more reliable than they are.

Marks are words, their first letters (which catch inflected and compound forms) and
runs of symbols. The telling ones are chosen by how surely their share differs
between texts with and without a category.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.frames import pin
from kontor.sources.tables import read_table

#: Labelled texts that a chain is trained on at most. They are drawn evenly by a hash of the id.
MAX_LABELLED = 8192
#: Telling marks kept for each category.
MARKS = 256
FOLDS = 4
STARTS = (4, 6)
THRESHOLD = 0.5
#: Brings the values of the marks to the order of one, which the penalty on weights expects.
SCALE = 10.0

_WORD, _SYMBOLS = re.compile(r"[^\W\d_]+"), re.compile(r"[^\w\s.,;:'\"-]+")


def marks(text: str | None) -> dict[str, float]:
    """The marks of a whole text, each with the root of its share of all words and symbol runs."""
    counts: dict[str, int] = {}
    total = 0
    for token, times in Counter((text or "").lower().split()).items():
        words, symbols = ([token], ()) if token.isalpha() else (_WORD.findall(token), _SYMBOLS.findall(token))
        total += times * (len(words) + len(symbols))
        for mark in symbols:
            counts[mark] = counts.get(mark, 0) + times
        for word in words:
            counts[word] = counts.get(word, 0) + times
            for start in STARTS:
                if len(word) > start:
                    mark = word[:start] + "*"
                    counts[mark] = counts.get(mark, 0) + times
    return {mark: (times / total) ** 0.5 for mark, times in counts.items()}


def _logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.3, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the last one constant, by Newton's method."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + penalty * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _margin(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(rows @ weights[:-1] + weights[-1], -30, 30)


@dataclass
class Chain:
    """Classifiers in order. ``columns`` numbers the marks; ``weights`` holds one row per category."""

    categories: list[str]
    columns: dict[str, int]
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, categories: Sequence[str], columns: dict[str, int], rows: np.ndarray, labels: np.ndarray) -> Chain:
        """Train on the marks' values (one row per text) and 0/1 labels (one column per category)."""
        fold = np.arange(len(rows)) % FOLDS
        weights, seen = [], rows.astype(np.float64)
        for target in labels.T.astype(np.float64):
            weights.append(_logistic(seen, target))
            said = np.zeros(len(rows))
            for k in range(FOLDS):
                apart = fold == k
                if apart.any() and not apart.all():
                    said[apart] = _margin(seen[apart], _logistic(seen[~apart], target[~apart]))
            seen = np.hstack([seen, 1 / (1 + np.exp(-said))[:, None]])
        return cls(list(categories), columns, weights)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of each category (columns) for each text (rows)."""
        rows = np.zeros((len(texts), len(self.columns)))
        for row, text in zip(rows, texts):
            held = marks(text)
            for mark in held.keys() & self.columns.keys():
                row[self.columns[mark]] = SCALE * held[mark]
        for weights in self.weights:
            rows = np.hstack([rows, 1 / (1 + np.exp(-_margin(rows, weights)))[:, None]])
        return rows[:, len(self.columns):]


def learn(texts: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
          text_col: str = "text", max_labelled: int = MAX_LABELLED) -> Chain:
    """Train a chain on labelled texts, ``max_labelled`` at most.

    ``labels`` has the id and a 0/1 column per category, in the order of the chain.
    Rows with a null or another value in any of them are left out.
    """
    @F.pandas_udf("map<string, double>")
    def found_marks(column: pd.Series) -> pd.Series:
        return column.map(marks)

    valid = F.col(id_col).isNotNull()
    for c in categories:
        valid = valid & F.col(c).isin(0, 1)
    names = [f"_label_{i}" for i in range(len(categories))]
    chosen = (labels.filter(valid).select(F.col(id_col).alias("_id"), *[F.col(c).alias(n) for c, n in zip(categories, names)])
              .orderBy(F.xxhash64("_id"), "_id", *names).limit(max_labelled))
    sample = pin(texts.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                 .join(F.broadcast(chosen), "_id")
                 .select("_id", *names, found_marks("_text").alias("_marks"))
                 .withColumn("_row", F.monotonically_increasing_id()))
    totals = sample.agg(F.count(F.lit(1)), *[F.sum(n) for n in names]).first()
    held = sample.select(*names, F.explode(F.map_keys("_marks")).alias("mark")).groupBy("mark").agg(
        F.count(F.lit(1)).alias("_all"), *[F.sum(n).alias(n) for n in names])
    telling = None
    for name, positive in zip(names, totals[1:]):
        with_it, without = F.col(name) + 0.5, F.col("_all") - F.col(name) + 0.5
        odds = F.log(with_it / without) - F.log(F.lit((positive or 0) + 1.0) / F.lit(totals[0] - (positive or 0) + 1.0))
        surest = held.select("mark", F.abs(odds / F.sqrt(1 / with_it + 1 / without)).alias("_sure")).orderBy(
            F.desc("_sure"), "mark").limit(MARKS).select("mark")
        telling = surest if telling is None else telling.union(surest)
    columns = {row.mark: i for i, row in enumerate(telling.distinct().orderBy("mark").collect())}
    found = sample.select("_id", "_row", *names, F.map_filter("_marks", lambda m, _: m.isin(*columns)).alias("_marks")
                          ).orderBy(F.xxhash64("_id"), "_row").toPandas()
    rows = np.zeros((len(found), len(columns)))
    for row, held_marks in zip(rows, found["_marks"]):
        for mark, value in held_marks.items():
            row[columns[mark]] = SCALE * value
    return Chain.fit(categories, columns, rows, found[names].to_numpy())


def score(spark: SparkSession, chain: Chain, text: Column) -> Column:
    """An array with the probability of each of the chain's categories."""
    # plain values, as workers need no installed copy of this package
    shared = spark.sparkContext.broadcast((chain.categories, chain.columns, chain.weights))

    @F.pandas_udf("array<double>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Chain(*shared.value)
        for texts in batches:
            yield pd.Series(list(known.score(texts.tolist())), dtype="object")

    return scored(text)


def toxicity(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability and verdict of every category for every row.

    Returns ``id_col`` and for each category ``<name>_score`` (0 to 1) and ``<name>``
    (whether the score reaches the threshold). A null or empty text scores as one
    without any mark. Repeated rows score alike. Other columns are not read; an empty
    table gives an empty result.
    """
    scored = docs.select(F.col(id_col).alias("_id"), score(docs.sparkSession, chain, F.col(text_col)).alias("_scores"))
    columns = [F.col("_id").alias(id_col)]
    for i, name in enumerate(chain.categories):
        columns += [F.col("_scores")[i].alias(f"{name}_score"), (F.col("_scores")[i] >= THRESHOLD).alias(name)]
    return scored.select(*columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity, predicted after and with the help of its being junk."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity(docs, learn(docs, labels, ["junk", "toxic"])).select("doc_id", "toxic", "toxic_score", "junk_score")
