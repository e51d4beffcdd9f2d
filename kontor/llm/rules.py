"""Quality rules learnt from document statistics: gradient-boosted trees over counts.

Every text becomes a dozen statistics, such as its share of symbols or of repeated words.
Small trees, each fitted to what those before it left over, turn them into the odds that a
text is good. Some statistics can only count against a text: more repetition never raises
its score. Trees keep that rule by splitting on such a statistic only if the side with less
of it scores at least as high, and by keeping everything below a split on its side of the
middle between the two.

All trees have the same depth and lie in flat arrays, node ``i`` above ``2i + 1`` and
``2i + 2``. A batch of texts walks down all trees at once, one level per step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.sources.tables import read_table

#: Labelled texts that the trees learn from at most, drawn evenly by a hash of the id.
MAX_LABELLED = 16_384
THRESHOLD = 0.3
#: Words that a repeated run of words has at least.
WINDOW = 8
#: Fewer words, or a larger share of repeated ones (in per cent), fail a text whatever the trees say.
MIN_WORDS, MAX_REPEATED = 20, 30

TREES, DEPTH, RATE, BINS = 60, 3, 0.2, 32
#: A leaf needs this much weight (a text whose label is open has a quarter), and is drawn to zero by as much.
LEAF_WEIGHT = SHRINKAGE = 1.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees read, and whether more of it can only lower the score (-1) or may do either (0).
STATISTICS = {
    "words": 0, "word_length": 0, "symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "distinct_words": 0,
    "capitals": -1, "digits": -1, "marks": -1, "line_words": 0,
}

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_MARKS = np.frombuffer(b"!?;:=_~^/\\+@[]{}()\"'`", np.uint8)
_WEIGHTS = np.random.default_rng(8).integers(0, 2 ** 64, WINDOW, np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words that stand in a run of ``WINDOW`` words found twice or more, the first included; and distinct words."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    runs = len(words) - WINDOW + 1
    if runs < 2:
        return 0, len(numbers)
    hashed = np.zeros(runs, np.uint64)
    for i, weight in enumerate(_WEIGHTS):
        hashed += codes[i:i + runs] * weight
    order = np.argsort(hashed, kind="stable")
    same = hashed[order[1:]] == hashed[order[:-1]]
    windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)
    if not same.any():
        return 0, len(numbers)
    if (windows[order[1:][same]] != windows[order[:-1][same]]).any():
        # two different runs share a hash
        _, which, times = np.unique(windows, axis=0, return_inverse=True, return_counts=True)
        found = np.flatnonzero(times[which.ravel()] > 1)
    else:
        found = np.union1d(order[1:][same], order[:-1][same])
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, found, 1)
    np.add.at(covered, found + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(covered)[:-1])), len(numbers)


def measure(text: bytes | None) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and ``STATISTICS`` of a whole text in UTF-8; null counts as empty."""
    text = text or b""
    words = text.split()
    if not words:
        return [0] * len(COUNTS), [0.0] * len(STATISTICS)
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = len(text) - int(of[0x80:0xC0].sum())  # continuation bytes belong to the character before
    word_chars, symbols = chars - int(of[_SPACES].sum()), int(of[_SYMBOLS].sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    duplicates = len(lines) - len(set(lines))
    repeated, distinct = repeated_words(words)
    share = lambda n: float(n) / word_chars
    n = len(words)
    return ([n, word_chars, symbols, duplicates, repeated],
            [np.log1p(n), word_chars / n, share(symbols), duplicates / len(lines), repeated / n, distinct / n,
             share(of[ord("A"):ord("Z") + 1].sum()), share(of[ord("0"):ord("9") + 1].sum()), share(of[_MARKS].sum()),
             np.log1p(n / len(lines))])


@dataclass
class BoostedTrees:
    """Trees of equal depth in flat arrays, one row per tree; inner nodes come before leaves."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, directions: np.ndarray, trees: int = TREES) -> BoostedTrees:
        """Fit to 0 or 1. ``directions`` holds -1, 0 or 1 per feature: may more of it only lower, or only raise, the score?"""
        usual = (labels.sum() + 1) / (len(labels) + 2)
        base = float(np.log(usual / (1 - usual)))
        edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0) if len(rows) else np.zeros((BINS - 1, len(directions)))
        binned = np.stack([np.searchsorted(e, r) for e, r in zip(edges.T, rows.T)], axis=1)
        grown, score = [], np.full(len(rows), base)
        for _ in range(trees if len(rows) else 0):
            chance = 1 / (1 + np.exp(-score))
            feature, bin_limit, leaf = _grow(binned, labels - chance, chance * (1 - chance), directions)
            # the last bin lies above all edges; a node that isn't split sends every row to the left
            limit = np.where(bin_limit < BINS - 1, edges[np.minimum(bin_limit, BINS - 2), feature], np.inf)
            grown.append((feature, limit, RATE * leaf))
            score += cls(0.0, *(part[None] for part in grown[-1])).margin(rows)
        shapes = (2 ** DEPTH - 1, np.int64), (2 ** DEPTH - 1, np.float64), (2 ** DEPTH, np.float64)
        return cls(base, *(np.array([g[i] for g in grown], t).reshape(-1, n) for i, (n, t) in enumerate(shapes)))

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the leaves that each row reaches, in log odds."""
        tree, node = np.arange(len(self.features)), np.zeros((len(rows), len(self.features)), np.int64)
        for _ in range(DEPTH):
            above = rows[np.arange(len(rows))[:, None], self.features[tree, node]] > self.limits[tree, node]
            node = 2 * node + 1 + above
        return self.base + self.leaves[tree, node - (2 ** DEPTH - 1)].sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1, from 0 to 1."""
        return 1 / (1 + np.exp(-self.margin(rows)))


def _grow(binned: np.ndarray, slope: np.ndarray, weight: np.ndarray, directions: np.ndarray):
    """One tree: feature and bin per inner node (rows above the bin go right), and leaf values."""
    inner = 2 ** DEPTH - 1
    feature, limit = np.zeros(inner, np.int64), np.full(inner, BINS - 1)
    leaf = np.zeros(inner + 1)
    open_nodes = [(0, np.arange(len(binned)), -np.inf, np.inf)]
    cells = binned + np.arange(binned.shape[1]) * BINS
    while open_nodes:
        node, rows, low, high = open_nodes.pop()
        value = lambda s, w: np.clip(s / (w + SHRINKAGE), low, high)
        gain = lambda s, w: s * value(s, w) - (w + SHRINKAGE) * value(s, w) ** 2 / 2
        slope_sum, weight_sum = slope[rows].sum(), weight[rows].sum()
        if node >= inner:
            leaf[node - inner] = value(slope_sum, weight_sum)
            continue
        size = binned.shape[1] * BINS
        sums = [np.bincount(cells[rows].ravel(), np.repeat(x[rows], binned.shape[1]), size).reshape(-1, BINS).cumsum(axis=1)
                for x in (slope, weight)]
        left, right = (sums[0], sums[1]), (slope_sum - sums[0], weight_sum - sums[1])
        gains = gain(*left) + gain(*right) - gain(slope_sum, weight_sum)
        allowed = (left[1] >= LEAF_WEIGHT) & (right[1] >= LEAF_WEIGHT)
        allowed &= (value(*right) - value(*left)) * directions[:, None] >= 0
        gains = np.where(allowed, gains, 0)
        best = np.unravel_index(np.argmax(gains), gains.shape)
        if gains[best] <= 1e-9:
            open_nodes.append((2 * node + 1, rows, low, high))
            continue
        feature[node], limit[node] = best
        middle = (value(left[0][best], left[1][best]) + value(right[0][best], right[1][best])) / 2
        above = binned[rows, best[0]] > best[1]
        rising, falling = directions[best[0]] > 0, directions[best[0]] < 0
        open_nodes.append((2 * node + 1, rows[~above], middle if falling else low, middle if rising else high))
        open_nodes.append((2 * node + 2, rows[above], middle if rising else low, middle if falling else high))
    return feature, limit, leaf


def learn(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> BoostedTrees:
    """Fit the trees on the statistics of labelled texts, ``max_labelled`` at most.

    Labels other than 0 and 1, null ids and texts without a label are left out.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .filter(F.col("_label").isin(0, 1) & F.col("_id").isNotNull())
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_labelled))

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, label, text in (b.columns for b in batches):
            found = [measure(t.as_py())[1] for t in text]
            yield pa.RecordBatch.from_arrays([ids, label, pa.array(found, pa.list_(pa.float64()))], names=["_id", "_label", "_found"])

    found = (texts.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("binary").alias("_text"))
             .join(F.broadcast(chosen), "_id").select("_id", F.col("_label").cast("int").alias("_label"), "_text")
             .mapInArrow(statistics, "_id long, _label int, _found array<double>").orderBy("_id", "_label").toPandas())
    rows = np.array(found["_found"].tolist(), np.float64).reshape(len(found), len(STATISTICS))
    return BoostedTrees.fit(rows, found["_label"].to_numpy(np.float64), np.array(list(STATISTICS.values())))


def check_texts(texts: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each whole text and decide whether it stays.

    Columns: ``id_col``, the ``COUNTS``, base_failed (too few words or too many repeated
    ones), score (chance of being good) and kept (not failed, and scored ``THRESHOLD`` at
    least). Null and empty texts count zero everywhere and fail. One row per input row,
    repeated ids included; other columns are not read.
    """
    # arrays, as workers need no installed copy of this package
    shared = texts.sparkSession.sparkContext.broadcast((model.base, model.features, model.limits, model.leaves))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = BoostedTrees(*shared.value)
        for ids, text in (b.columns for b in batches if b.num_rows):
            counts, statistics = zip(*(measure(t.as_py()) for t in text))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, np.array(counts, np.int64).T),
                                              pa.array(trees.score(np.array(statistics)))], names=[id_col, *COUNTS, "score"])

    rows = texts.select(id_col, F.col(text_col).cast("binary").alias("_text"))
    types = ", ".join(f"{c} long" for c in COUNTS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (rows.mapInArrow(checked, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, {types}, score double")
            .select(id_col, *COUNTS, failed.alias("base_failed"), "score")
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD)))


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    return check_texts(docs, learn(docs, read_table(spark, data_dir, "labels")))
