"""Quality scores by the vote of the nearest labelled texts.

A text becomes a vector of hashed character patterns. A truncated singular value
decomposition of a labelled sample gives the latent directions (latent semantic
analysis). The labelled vectors in that space are few enough to broadcast. Every
text is compared with all of them by blocked matrix products, and its nearest
neighbours vote with their cosine as weight.

Three kinds of pattern are counted: triples of characters, which tell languages and
wording apart; triples of character classes, which show symbols, tables and
capitals; and how much of the text its most frequent triples cover, which shows
repetition whatever is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources.tables import read_table

#: Labelled texts that a model holds at most. They are drawn evenly by a hash of the id.
MAX_LABELLED = 8192
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.3
BUCKETS = 512
#: One text in this many is held out from the labels, by the CRC-32 of its id.
HOLD_OUT = 5

_SPECTRUM = 2 ** np.arange(10)


def _classes() -> np.ndarray:
    """The class of each byte: letters by case, digits, bytes beyond ASCII, every other byte by itself."""
    table = np.arange(256, dtype=np.uint32)
    table[ord("a"):ord("z") + 1] = ord("a")
    table[ord("A"):ord("Z") + 1] = ord("A")
    table[ord("0"):ord("9") + 1] = ord("0")
    table[128:] = ord("a")
    return table


_CLASSES = _classes()


def _triples(codes: np.ndarray) -> np.ndarray:
    """Counts of hashed runs of three codes."""
    mixed = codes[:-2] * np.uint32(2654435761) ^ codes[1:-1] * np.uint32(2246822519) ^ codes[2:] * np.uint32(3266489917)
    return np.bincount(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / max(float(np.linalg.norm(x)), 1e-12)


def patterns(text: str | None) -> np.ndarray:
    """The pattern vector of a whole text; zeros if it has fewer than three bytes."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) < 3:
        return np.zeros(2 * BUCKETS + len(_SPECTRUM), np.float32)
    wording, shape = _triples(data.astype(np.uint32)), _triples(_CLASSES[data])
    covered = np.cumsum(np.sort(wording)[::-1])[_SPECTRUM - 1] / wording.sum()
    return np.concatenate([_unit(np.sqrt(wording)), 2 * _unit(np.sqrt(shape)), covered]).astype(np.float32)


@dataclass
class NeighbourVote:
    """Labelled texts in latent space. ``basis`` maps pattern vectors into it."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        """Decompose pattern vectors (one row per labelled text) and keep the leading directions."""
        _, directions = np.linalg.eigh((rows.T @ rows).astype(np.float64))
        basis = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS], np.float32)
        return cls(basis, cls._latent(rows, basis), labels.astype(np.float32))

    @staticmethod
    def _latent(rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
        latent = rows @ basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, rows: np.ndarray, block: int = 512) -> np.ndarray:
        """Share of label 1 in the weighted vote, from 0 to 1.

        A text near no labelled text, such as an empty one, gets the share of
        label 1 among all labels (0.5 without labels).
        """
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        scores = np.full(len(rows), usual)
        nearest = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(rows) if nearest else 0, block):
            cosines = self._latent(rows[start:start + block], self.basis) @ self.vectors.T
            near = np.argpartition(cosines, -nearest, axis=1)[:, -nearest:]
            weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** 8
            total = weights.sum(axis=1)
            vote = (weights * self.labels[near]).sum(axis=1)
            scores[start:start + block] = np.where(total > 1e-9, vote / np.maximum(total, 1e-9), usual)
        return scores


def learn(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> NeighbourVote:
    """Fit the vote on labelled texts, ``max_labelled`` at most.

    Labels other than 0 and 1, null ids and texts without a label are left out.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .filter(F.col("_label").isin(0, 1) & F.col("_id").isNotNull())
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_labelled))

    @F.pandas_udf("binary")
    def pattern_bytes(column: pd.Series) -> pd.Series:
        return column.map(lambda text: patterns(text).tobytes())

    found = (texts.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
             .join(F.broadcast(chosen), "_id")
             .select("_id", "_label", pattern_bytes("_text").alias("_patterns"))
             .orderBy("_id", "_label").toPandas())
    rows = np.frombuffer(b"".join(found["_patterns"]), np.float32).reshape(len(found), 2 * BUCKETS + len(_SPECTRUM))
    return NeighbourVote.fit(rows, found["_label"].to_numpy(np.float32))


def score(spark: SparkSession, model: NeighbourVote, text: Column) -> Column:
    """The model's score of each text as a column."""
    # arrays, as workers need no installed copy of this package
    shared = spark.sparkContext.broadcast((model.basis, model.vectors, model.labels))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vote = NeighbourVote(*shared.value)
        for texts in batches:
            rows = [patterns(t) for t in texts]
            yield pd.Series(vote.score(np.stack(rows)) if rows else [], dtype="float64")

    return scored(text)


def _held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string")) % HOLD_OUT == 0


def _learnt(spark: SparkSession, docs: DataFrame, data_dir: str) -> NeighbourVote:
    return learn(docs, read_table(spark, data_dir, "labels").filter(~_held_out("doc_id")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score; labels of the held-out fifth are not learnt from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"),
                         score(spark, _learnt(spark, docs, data_dir), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score at least the threshold; same columns.

    A null or empty text scores as the average label.
    """
    model = _learnt(spark, docs, data_dir)
    return docs.filter(score(spark, model, F.col("text")) >= THRESHOLD)
