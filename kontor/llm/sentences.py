"""Removal of repeated passages by sliding spans of sentences.

Every run of ``run`` sentences in a row is hashed. Where a run stands more than once in
the corpus, its first place stays and the sentences of all other places are removed.
Single sentences may repeat freely, so headings and set phrases survive.

Long sentences count as several: they are split before words that the text around them
chooses, so a passage is split alike wherever it stands, whatever it is joined to.
"""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.frames import pin, split_by_keys, store
from kontor.sources.tables import read_table

RUN = 2
#: Shorter runs may repeat by chance, as set phrases do. They are extended by what follows. In UTF-8 these are about
#: 20 English words or 40 Chinese signs, so a passage of over 50 words normally holds such a run, even between other words.
RUN_BYTES = 120

#: Sentences of more words are split. In any ``WINDOW`` words of them one is chosen to start a part, so that every
#: passage of over 50 words holds two whole parts or sentences.
LONG = 16
WINDOW = 8
#: A text of more words that has no place to split at is a run by itself.
PASSAGE = 50
#: A run is frequent if it stands at more than one in ``SHARE`` of all places, so there are fewer than ``SHARE`` of them.
SHARE = 10_000
#: Runs are first counted by groups of runs, so that few need a count of their own.
SIEVE = 1 << 16

#: White space after a sentence's last mark, or any that holds a line break.
_GAP = re.compile(r"(\s*\n\s*|(?<=[.!?…])\s+|(?<=[。！？])\s*)")


def split_sentences(text: str) -> tuple[list[str], list[str]]:
    """Sentences, and the white space after each. Joined in turn they give the text."""
    parts = _GAP.split(text)
    return parts[::2], [*parts[1::2], ""]


def _word_starts(codes: np.ndarray) -> np.ndarray:
    """Where words start. Every Chinese or Japanese character is one."""
    space = (codes <= 32) | (codes == 0xA0) | (codes == 0x3000)
    after_space = np.concatenate([[True], space[:-1]])
    return np.flatnonzero(~space & (after_space | (codes >= 0x3040) & (codes <= 0x9FFF)))


def _cuts(text: str, starts: np.ndarray) -> np.ndarray:
    """Positions within long sentences at which a part starts; ``starts`` has those of the sentences."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    words = _word_starts(codes)
    sentence = np.searchsorted(starts, words, "right") - 1
    long = np.bincount(sentence, minlength=len(starts)) > LONG
    words, sentence = words[long[sentence]], sentence[long[sentence]]
    if not len(words):
        return words
    padded = np.concatenate([codes, np.zeros(8, np.uint32)]).astype(np.uint64)
    value = np.zeros(len(words), np.uint64)
    for k in range(8):
        value = (value ^ padded[words + k]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    windows = np.lib.stride_tricks.sliding_window_view(value, WINDOW)
    lowest = WINDOW - 1 - windows[:, ::-1].argmin(axis=1)
    first = np.arange(len(windows))
    # one word said over and over gives no place to choose
    inside = (sentence[first] == sentence[first + WINDOW - 1]) & (windows.min(axis=1) < windows.max(axis=1))
    chosen = np.unique((first + lowest)[inside])
    return words[chosen[(chosen > 0) & (sentence[chosen] == sentence[chosen - 1])]]


def split_parts(text: str) -> tuple[list[str], list[str], list[int]]:
    """Sentences, long ones in parts; the white space after each; and the number of the sentence it is from."""
    sentences, gaps = split_sentences(text)
    if max(map(len, sentences)) <= 2 * LONG:
        return sentences, gaps, list(range(len(sentences)))
    ends = np.cumsum([len(s) + len(g) for s, g in zip(sentences, gaps)])
    cuts = _cuts(text, np.concatenate([[0], ends[:-1]])).tolist()
    parts, spaces, numbers, at, k = [], [], [], 0, 0
    for i, (sentence, gap) in enumerate(zip(sentences, gaps)):
        end = at + len(sentence)
        while k < len(cuts) and cuts[k] < end:
            piece = text[at:cuts[k]]
            parts.append(piece.rstrip())
            spaces.append(piece[len(parts[-1]):])
            numbers.append(i)
            at, k = cuts[k], k + 1
        parts.append(text[at:end])
        spaces.append(gap)
        numbers.append(i)
        at = end + len(gap)
    return parts, spaces, numbers


def runs_of(parts: list[str], run: int, run_bytes: int = RUN_BYTES) -> list[tuple[int, int]]:
    """First and last place (exclusive) of each run: ``run`` parts, and more until it has ``run_bytes`` bytes."""
    n = len(parts)
    if n < run:
        return [(0, n)] if len(" ".join(parts).split()) > PASSAGE else []
    size = lambda part: len(part) if part.isascii() else len(part.encode("utf-8", "surrogatepass"))
    at = [0, *accumulate(size(p) + 1 for p in parts)]
    found, end = [], run
    for i in range(n - run + 1):
        end = max(end, i + run)
        while end <= n and at[end] - at[i] - 1 < run_bytes:
            end += 1
        if end > n:
            break
        found.append((i, end))
    if found and found[-1][1] < n:
        # the last parts are too short for a run of their own, so one reaches back from the end
        found.append((found[-1][0], n))
    return found


def run_hashes(parts: list[str], run: int, run_bytes: int = RUN_BYTES) -> list[bytes]:
    """The hash of each of :func:`runs_of`."""
    return [xxhash.xxh3_64_digest("\n".join(parts[i:end]).encode("utf-8", "surrogatepass"))
            for i, end in runs_of(parts, run, run_bytes)]


def _runs(run: int, run_bytes: int):
    def found(batches):
        for batch in batches:
            places, hashes, rows = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                digests = run_hashes(split_parts(text)[0], run, run_bytes)
                places += range(len(digests))
                hashes += digests
                rows += [row] * len(digests)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()),
                 pa.array(np.frombuffer(b"".join(hashes), np.int64))], names=["_doc", "_place", "_run"])

    return found


def without_runs(text: str, places: list[int] | None, run: int, run_bytes: int = RUN_BYTES) -> tuple[str, int, int]:
    """The text without the runs numbered ``places``, all its sentences, and those that lost text."""
    if not places:
        return text, len(split_sentences(text)[0]), 0
    parts, gaps, numbers = split_parts(text)
    runs = runs_of(parts, run, run_bytes)
    gone = {k for place in places for k in range(*runs[place])}
    left = "".join(p + g for i, (p, g) in enumerate(zip(parts, gaps)) if i not in gone)
    return left.strip(), numbers[-1] + 1, len({numbers[k] for k in gone})


def _cut(run: int, run_bytes: int):
    def cut(batches):
        for batch in batches:
            done = [without_runs(t, p, run, run_bytes) for t, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            text, total, gone = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                names=["_id", "text", "n_sentences", "n_removed"])

    return cut


def _first_places(runs: DataFrame) -> DataFrame:
    """The first place of every frequent run. A run that holds most of the corpus is met by partial aggregates only."""
    sieve = F.pmod("_run", F.lit(SIEVE))
    bar = runs.count() / SHARE
    # fewer than SHARE numbers, as each stands for more than one in SHARE of all places
    full = [row["_sieve"] for row in runs.groupBy(sieve.alias("_sieve")).count().filter(F.col("count") > bar).collect()]
    return pin(runs.filter(sieve.isin(full)).groupBy("_run")
               .agg(F.count(F.lit(1)).alias("_times"), F.min(F.struct("_doc", "_place")).alias("_first"))
               .filter(F.col("_times") > bar).drop("_times"))


def _later_places(runs: DataFrame) -> DataFrame:
    """All places of runs but the first of each.

    Places of one run meet in one task and are ranked in order. Those of frequent runs
    are dealt over all tasks, since each can be compared with the run's first place.
    """
    place = F.struct("_doc", "_place")
    looked_up = runs.join(F.broadcast(_first_places(runs)), "_run", "left")
    deal = F.when(F.col("_first").isNotNull(), F.xxhash64("_doc", "_place"))
    rank = F.rank().over(Window.partitionBy("_run", "_deal").orderBy("_doc", "_place"))
    return (looked_up.withColumn("_deal", deal).withColumn("_rank", rank)
            .filter(F.when(F.col("_first").isNull(), F.col("_rank") > 1).otherwise(place != F.col("_first")))
            .select("_doc", "_place"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN,
                             run_bytes: int = RUN_BYTES) -> DataFrame:
    """Remove sentences that belong to a run of ``run`` sentences seen before.

    Runs of fewer than ``run_bytes`` bytes are extended, and a text shorter than that stays.
    The first place of a run is the one in the document with the smallest id (null
    comes first), then the earliest in the text. Returns one row per input row:
    ``id_col``, ``text`` (what is left), ``n_sentences`` and ``n_removed`` (sentences
    removed whole or in part). Null counts as empty. Rows that repeat both id and text are one document: they keep
    the same sentences. Other columns are not read; an empty table gives an empty
    result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("_id"), text.alias("_text"),
                        F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("_doc"))
    runs = store(texts.select("_doc", "_text").mapInArrow(
        _runs(run, run_bytes), f"_doc struct<id: {id_type}, text: bigint>, _place int, _run long"), "runs")
    later = pin(_later_places(runs).groupBy("_doc").agg(F.collect_set("_place").alias("_places")))
    cut, whole = split_by_keys(texts, later, "_doc")
    return (cut.join(later, "_doc", "left").select("_id", "_text", "_places")
            .union(whole.select("_id", "_text", F.lit(None).cast("array<int>")))
            .mapInArrow(_cut(run, run_bytes), f"_id {id_type}, text string, n_sentences long, n_removed long")
            .withColumnRenamed("_id", id_col))


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
