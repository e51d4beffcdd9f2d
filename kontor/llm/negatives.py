"""Hard negatives for contrastive training, found by angular triangle filtering.

Every vector stores its angles to a few reference directions. The angle between two
vectors lies between the difference and the sum of their angles to any reference, which
bounds their cosine; times both norms, and widened by a margin for rounding, it bounds
their score. Vectors are stored in the order of these angles, so that a cell of
neighbouring ones shares narrow bounds. An anchor is only scored against the cells whose
bounds overlap a range of scores that it still looks for. The scores themselves are whole
numbers, so no rounding decides.

Anchors are taken in blocks of bounded size. A block travels to all tasks, each of which
searches its part of the table and returns the best rows for every anchor.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.llm.frames import pin, store

POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these per cent of the positive's score.
LOWEST, HIGHEST = 50, 95
#: Vector components become whole multiples of one in ``SCALE``.
SCALE = 256
REFERENCES = 8
#: Vectors from which the reference directions are chosen.
REFERENCE_SAMPLE = 1024
#: Anchors that travel together, neighbouring vectors that share bounds, and vectors for one task.
ANCHOR_BLOCK, CELL, TASK_ROWS = 4096, 256, 65_536
#: Beyond this norm, per cents of a score may not fit 64 bits.
LONGEST = 2.0 ** 28
#: Below this product of norms, floating-point sums are exact.
EXACT = 2.0 ** 52
#: More than angles and cosines can be off by rounding, in radians.
_MARGIN = 1e-5
_NONE = np.iinfo(np.int64).min
#: Rows found that are held before only the best are kept.
HELD = 1 << 20

STORED = "_number long, _id long, _label long, _vector binary, _angles binary, _norm double, _near int, _turn double"
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
         "negative_score long")
FOUND = "_anchor long, anchor_id long, _place int, _found long, _id long, _score long"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


class Rows(NamedTuple):
    """Stored vectors as arrays."""

    numbers: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> Rows:
        number, ids, labels, vectors, angles, norms = (table.column(i) for i in range(6))
        parts = [np.frombuffer(b"".join(c.to_pylist()), t).reshape(len(number), -1).astype(np.float64)
                 for c, t in ((vectors, np.int32), (angles, np.float32))]
        return cls(*(c.to_numpy() for c in (number, ids, labels)), *parts, norms.to_numpy())

    def pick(self, which) -> Rows:
        return Rows(*(part[which] for part in self))


def angles_to(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles of whole vectors to unit directions; a zero vector counts as upright on all."""
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1)[:, None], -1, 1))


def score_bounds(anchors: Rows, cell: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each anchor can have with any row of a cell."""
    nearest, farthest = cell.angles.min(axis=0), cell.angles.max(axis=0)
    least = np.maximum(nearest - anchors.angles, anchors.angles - farthest).max(axis=1) - _MARGIN
    most = np.minimum(anchors.angles + farthest, 2 * math.pi - anchors.angles - nearest).min(axis=1) + _MARGIN
    ends = anchors.norms[:, None] * np.array([cell.norms.min(), cell.norms.max()])
    slack = 1 + ends[:, 1] * _MARGIN
    low, high = np.cos(np.minimum(most, math.pi)), np.cos(np.maximum(least, 0))
    return (np.where(low > 0, ends[:, 0], ends[:, 1]) * low - slack,
            np.where(high > 0, ends[:, 1], ends[:, 0]) * high + slack)


def scores(anchors: Rows, cell: Rows) -> np.ndarray:
    """Exact inner products of whole vectors."""
    if anchors.norms.max() * cell.norms.max() < EXACT:
        return (anchors.vectors @ cell.vectors.T).astype(np.int64)
    return anchors.vectors.astype(np.int64) @ cell.vectors.T.astype(np.int64)


class Search:
    """The best rows for each anchor in several ranges of scores, kept while cells pass by."""

    def __init__(self, anchors: Rows, low: np.ndarray, high: np.ndarray, same_label: bool, keep: int):
        self.anchors, self.low, self.high = anchors, low.copy(), high
        self.same_label, self.keep = same_label, keep
        self.found = [np.zeros((0, 5), np.int64)]

    def see(self, cell: Rows) -> None:
        """Score the cell against the anchors whose ranges its bounds overlap."""
        lowest, highest = score_bounds(self.anchors, cell)
        overlap = (self.low <= self.high) & (self.low <= highest[:, None]) & (self.high >= lowest[:, None])
        chosen = np.flatnonzero(overlap.any(axis=1))
        if not len(chosen):
            return
        anchors = self.anchors.pick(chosen)
        score = scores(anchors, cell)
        fits = (anchors.labels[:, None] == cell.labels) == self.same_label
        fits &= anchors.numbers[:, None] != cell.numbers
        for place in range(self.low.shape[1]):
            low, high = self.low[chosen, place], self.high[chosen, place]
            hit = fits & (score >= low[:, None]) & (score <= high[:, None])
            many = np.flatnonzero(hit.sum(axis=1) > self.keep)
            if len(many):
                # a range's floor rises to the last score that can still be among its best; of ties there, the first count
                floor = np.partition(np.where(hit[many], score[many], _NONE), -self.keep, axis=1)[:, -self.keep]
                self.low[chosen[many], place] = floor
                tie = hit[many] & (score[many] == floor[:, None])
                hit[many] &= (score[many] > floor[:, None]) | (tie & (tie.cumsum(axis=1) <= self.keep))
            row, column = np.nonzero(hit)
            self.found.append(np.column_stack([chosen[row], np.full(len(row), place), -score[row, column],
                                               cell.ids[column], cell.numbers[column]]))
        if sum(map(len, self.found)) > HELD:
            self.best()

    def best(self) -> np.ndarray:
        """The best rows so far: anchor's index, range, falling score, id and number."""
        rows = np.concatenate(self.found)
        rows = rows[np.lexsort(rows.T[::-1])]
        start = np.ones(len(rows), bool)
        start[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
        heads = np.flatnonzero(start)
        rank = np.arange(len(rows)) - np.repeat(heads, np.diff(np.append(heads, len(rows))))
        full = rows[rank == self.keep - 1]
        np.maximum.at(self.low, (full[:, 0], full[:, 1]), -full[:, 2])
        self.found = [rows[rank < self.keep]]
        return self.found[0]


def _searched(anchors: Rows, low: np.ndarray, high: np.ndarray, same_label: bool, keep: int):
    """``mapInArrow`` function over stored vectors: the best rows of a task for every range of every anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(anchors, low, high, same_label, keep)
        for batch in batches:
            for start in range(0, batch.num_rows, CELL):
                cell = Rows.of(batch.slice(start, CELL))
                search.see(cell.pick(np.lexsort((cell.numbers, cell.ids))))
        which, place, score, ids, numbers = search.best().T
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.numbers[which]), pa.array(anchors.ids[which]), pa.array(place, pa.int32()),
             pa.array(numbers), pa.array(ids), pa.array(-score)], names=_names(FOUND))

    return run


def _first(found: DataFrame, keep: int) -> DataFrame:
    """The best rows of all tasks for each range of each anchor, with their rank."""
    order = Window.partitionBy("_anchor", "_place").orderBy(F.desc("_score"), "_id", "_found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in whole multiples, with their norm; those too long to be scored stay out."""
    for batch in batches:
        ids, labels, vectors = batch.columns
        rows = [np.floor(SCALE * np.array(v, np.float64)) for v in vectors.to_pylist()]
        norms = np.array([np.linalg.norm(r) for r in rows])
        keep = pa.array(np.flatnonzero(norms < LONGEST))
        packed = [r.astype(np.int32).tobytes() if n < LONGEST else b"" for r, n in zip(rows, norms)]
        yield pa.RecordBatch.from_arrays([c.take(keep) for c in (ids, labels, pa.array(packed, pa.binary()), pa.array(norms))],
                                         names=["_id", "_label", "_vector", "_norm"])


def _spread_out(vectors: np.ndarray) -> np.ndarray:
    """Unit directions among the rows, each far from those before it."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    chosen, near = [0], np.full(len(unit), -np.inf)
    for _ in range(min(REFERENCES, len(unit)) - 1):
        near = np.maximum(near, unit @ unit[chosen[-1]])
        chosen.append(int(np.argmin(near)))
    return unit[chosen]


def _measured(references: np.ndarray):
    """Add each vector's angles to the references, and which of them is nearest at what angle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, labels, vectors, norms in (b.columns for b in batches if b.num_rows):
            rows = np.frombuffer(b"".join(vectors.to_pylist()), np.int32).reshape(len(ids), -1).astype(np.float64)
            angles = angles_to(rows, norms.to_numpy(), references).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [number, ids, labels, vectors, pa.array([a.tobytes() for a in angles], pa.binary()), norms,
                 pa.array(angles.argmin(axis=1), pa.int32()), pa.array(angles.min(axis=1), pa.float64())],
                names=_names(STORED))

    return run


def _mined(rows: DataFrame, anchor: Column, positives: int, negatives: int, lowest: int, highest: int) -> list[DataFrame]:
    """Hard negatives among vectors of one length, with block after block of anchors."""
    sample = rows.orderBy(F.xxhash64("_number"), "_number").limit(REFERENCE_SAMPLE).toPandas()
    references = _spread_out(np.array([np.frombuffer(v, np.int32) for v in sample["_vector"]], np.float64))
    count = rows.count()
    tasks = max(math.ceil(count / TASK_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / CELL)))
    near = ["_near", "_turn", "_number"]
    stored = pin(rows.mapInArrow(_measured(references), STORED).repartitionByRange(tasks, *near).sortWithinPartitions(*near))
    wanted = pin(stored.filter(anchor))
    blocks, results = math.ceil(wanted.count() / ANCHOR_BLOCK), []
    for block in range(blocks):
        anchors = Rows.of(wanted.filter(F.pmod(F.xxhash64("_number"), F.lit(blocks)) == block).orderBy("_number").toArrow())
        everything = np.full((len(anchors.ids), 1), _NONE)
        best = pin(_first(stored.mapInArrow(_searched(anchors, everything, ~everything, True, positives), FOUND), positives)
                   .select("_anchor", (F.col("rank") - 1).alias("_place"), F.col("_id").alias("positive_id"),
                           F.col("_score").alias("positive_score")))
        known = best.toPandas()
        place = np.searchsorted(anchors.numbers, known["_anchor"].to_numpy()), known["_place"].to_numpy()
        low, high = np.zeros((len(anchors.ids), positives), np.int64), np.full((len(anchors.ids), positives), -1)
        low[place] = -(-known["positive_score"].to_numpy() * lowest // 100)
        high[place] = known["positive_score"].to_numpy() * highest // 100
        found = _first(stored.mapInArrow(_searched(anchors, low, high, False, negatives), FOUND), negatives)
        results.append(store(found.join(F.broadcast(best), ["_anchor", "_place"]).select(
            "anchor_id", "positive_id", "rank", F.col("_id").alias("negative_id"), "positive_score",
            F.col("_score").alias("negative_score")), "negatives"))
    return results


def hard_negatives(vectors: DataFrame, anchor: Callable[[Column], Column], id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Find, for anchors and their nearest rows of the same label, near rows of other labels.

    ``anchor`` makes a condition of the column of ids. Vectors become whole multiples of 1/256, rounded
    down, and two rows score their inner product. The ``positives`` best other rows of the
    anchor's label are its positives. For each, the ``negatives`` best rows of other labels
    follow that score from ``lowest`` to ``highest`` per cent of the positive's score. Equal
    scores go by smaller id. Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with a null id or label, a null vector, or a null, NaN or infinite component take no
    part, nor do vectors of a length over a million, whose scores might not fit 64 bits. Only
    vectors of equally many components are compared. Rows that repeat an id count as other
    rows. An anchor without positives or negatives gives no row; an empty table gives none.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("long").alias("_label"), F.col(vector_col).alias("_v"))
    whole = store(rows.mapInArrow(_whole, "_id long, _label long, _vector binary, _norm double")
                  .select(F.monotonically_increasing_id().alias("_number"), "*"), "vectors")
    sizes = [r[0] for r in whole.select(F.length("_vector")).distinct().collect()]
    found = [table for size in sizes for table in _mined(whole.filter(F.length("_vector") == size), anchor(F.col("_id")),
                                                         positives, negatives, lowest, highest)]
    return functools.reduce(DataFrame.union, found, spark.createDataFrame([], MINED))
