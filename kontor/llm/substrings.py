"""Removal of long byte strings that stand more than once in a corpus, by sorted suffixes.

The question is which suffixes share their first ``length`` bytes with another one.
Sorting all suffixes of a large corpus would take many times its size, so they are
dealt into buckets and sorted one bucket at a time, and long ties are settled by a
sample of positions whose surroundings are compared once for the whole corpus.

The sample covers every string of ``length`` bytes: of the positions within it, the
one with the smallest hash of the 16 bytes that follow. Equal strings hold it at the
same place, so the bytes there name the suffix's bucket. Neighbouring suffixes share
their sample position and form a span. Three steps decide each span:

1. a span whose whole text stands elsewhere is repeated from end to end;
2. a span whose bucket holds no other text is not repeated at all;
3. for the others (the edges of repeated passages, mostly) the texts of a bucket are
   brought together and its suffixes sorted. Buckets with very many texts send the
   hashes of their suffixes to be counted by Spark instead, so none is held in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.frames import sorted_groups, split_by_keys, store
from kontor.sources.tables import read_table

LENGTH = 400
SEED_BYTES = 16
#: Buckets with more texts are counted by Spark.
BUCKET = 4096
#: Rows that one step of numpy or Arrow takes, where texts or buckets by themselves have few.
ROWS = 256
_SLICE = 1 << 22

_RANDOM = np.random.default_rng(400)
_BYTES = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_MIX = [np.uint64(x | 1) for x in _RANDOM.integers(1 << 62, 1 << 63, 3, dtype=np.uint64).tolist()]


def _seeds(data: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each position on."""
    x = data.astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] | x[width:] << np.uint64(8 * width)
    mixed = x[:-8] * _MIX[0] ^ x[8:] * _MIX[1]
    return (mixed ^ mixed >> np.uint64(29)) * _MIX[2]


def spans(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of neighbouring starts with one sample position: first start, end, and bucket.

    A start is a position that ``length`` bytes follow. A text is worked through in
    slices, so memory does not grow with it.
    """
    window, found = length - SEED_BYTES + 1, []
    for at in range(0, len(data) - length + 1, _SLICE):
        seeds = _seeds(data[at:at + _SLICE + length - 1])
        starts = len(seeds) - window + 1
        # the position in the low half settles ties to the left
        order = seeds & ~np.uint64(0xFFFFFFFF) | np.arange(len(seeds), dtype=np.uint64)
        blocks = np.append(order, np.full(-len(order) % window, ~np.uint64(0))).reshape(-1, window)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:starts], ahead[window - 1:window - 1 + starts])
        first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        sample = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        found.append((at + first, at + np.append(first[1:], starts), seeds[sample]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _spans(length: int):
    def run(batches):
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                data = text.as_py()
                first, end, bucket = spans(np.frombuffer(data, np.uint8), length)
                if len(first):
                    whole = [xxhash.xxh3_64_intdigest(data[a:b + length - 1]) for a, b in zip(first.tolist(), end.tolist())]
                    found.append((np.full(len(first), row), bucket.view(np.int64), np.array(whole, np.uint64).view(np.int64),
                                  first, end))
            if found:
                row, *columns = (pa.array(np.concatenate(c)) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *columns],
                                                 names=["_doc", "_bucket", "_whole", "_first", "_end"])

    return run


def _span_texts(length: int):
    """The texts of a document's undecided spans."""
    def run(batches):
        for batch in batches:
            rows = []

            def taken():
                row, *columns = (pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))
                return pa.RecordBatch.from_arrays([batch.column(0).take(row), *columns],
                                                  names=["_doc", "_bucket", "_first", "_bytes"])

            for row, (text, undecided) in enumerate(zip(batch.column(1), batch.column(2))):
                data = text.as_py()
                rows += [(row, s["_bucket"], s["_first"], data[s["_first"]:s["_end"] + length - 1]) for s in undecided.as_py()]
                if len(rows) >= ROWS:
                    yield taken()
                    rows = []
            if rows:
                yield taken()

    return run


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers from 0 on, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def suffix_hashes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each start in each text: the text's number, the start, and the hash of the bytes that follow."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * _powers(_BASE, len(data))))
    sizes = np.array([len(t) for t in texts])
    starts = sizes - length + 1
    number = np.repeat(np.arange(len(texts)), starts)
    start = np.arange(len(number)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = start + np.repeat(np.cumsum(sizes) - sizes, starts)
    # dividing by the power at the start makes the hash independent of where the bytes stand
    return number, start, (sums[at + length] - sums[at]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[at]


def _runs(number: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes at which runs of neighbouring starts within one text begin and end."""
    breaks = np.flatnonzero((np.diff(number) != 0) | (np.diff(start) != 1)) + 1
    return np.append(0, breaks), np.append(breaks, len(number)) - 1


def _joined(groups: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Neighbouring groups as one table, of ``ROWS`` rows at most unless a single group has more."""
    held, rows = [], 0
    for group in groups:
        if held and rows + group.num_rows > ROWS:
            yield pa.concat_tables(held)
            held, rows = [], 0
        held.append(group)
        rows += group.num_rows
    if held:
        yield pa.concat_tables(held)


def _sorted_buckets(length: int):
    def run(batches):
        # equal strings lie in one bucket, so the suffixes of several can be sorted together
        for group in _joined(sorted_groups(batches, "_bucket")):
            number, start, suffix = suffix_hashes(group.column("_bytes").to_pylist(), length)
            order = np.argsort(suffix, kind="stable")
            same = suffix[order][1:] == suffix[order][:-1]
            repeated = np.zeros(len(suffix), bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            if repeated.any():
                number, start = number[repeated], start[repeated]
                begin, last = _runs(number, start)
                first = group.column("_first").to_numpy()[number[begin]]
                yield pa.RecordBatch.from_arrays(
                    [group.column("_doc").combine_chunks().take(pa.array(number[begin])),
                     pa.array(first + start[begin]), pa.array(first + start[last] + 1)], names=["_doc", "_first", "_end"])

    return run


def _span_suffixes(length: int):
    """The hashes of all suffixes in a document's undecided spans."""
    def run(batches):
        for batch in batches:
            for doc, data, undecided in zip(*(c.to_pylist() for c in batch.columns)):
                number, start, suffix = suffix_hashes([data[s["_first"]:s["_end"] + length - 1] for s in undecided], length)
                first = np.array([s["_first"] for s in undecided])[number] + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * len(first), batch.schema.field(0).type), pa.array(first),
                     pa.array(suffix.view(np.int64))], names=["_doc", "_first", "_suffix"])

    return run


def kept_bytes(data: bytes, starts: list[tuple[int, int]], length: int) -> tuple[bytes, int, int]:
    """What is left of a text without the strings at the given starts, the bytes removed, and their runs."""
    kept, at, runs = [], 0, 0
    for first, end in sorted(starts):
        stop = end + length - 1
        if first > at or not runs:
            kept.append(data[at:first])
            runs += 1
            at = stop
        at = max(at, stop)
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data) - len(left), runs


def _cut(length: int):
    def run(batches):
        for batch in batches:
            rows = []
            for doc, data, starts in zip(*(c.to_pylist() for c in batch.columns)):
                left, removed, runs = kept_bytes(data, [(s["_first"], s["_end"]) for s in starts or ()], length)
                rows.append((doc["id"], len(data), removed, runs, left))
            types = [batch.schema.field(0).type.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    All copies are cut, in the same text too; strings are judged on the texts as
    given and never reach across two of them. Returns one row per input row:
    ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the UTF-8 bytes left, which may begin or end within a character. Null
    counts as empty. A repeated row is a text of its own, so it and its copy are cut.
    Other columns are not read; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    doc_type = f"struct<id: {id_type}, text: bigint>"
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("_doc"),
                        text.cast("binary").alias("_text"))
    found = store(texts.mapInArrow(_spans(length), f"_doc {doc_type}, _bucket long, _whole long, _first long, _end long"),
                  "spans")
    shared = found.groupBy("_bucket").count().filter("count > 1").select("_bucket")
    common = store(found.join(shared, "_bucket"), "common-spans")
    # of a text that stands in many places, one copy is enough to compare others with
    wholes = store(common.groupBy("_bucket", "_whole").agg(F.count(F.lit(1)).alias("_copies"),
                                                           F.min(F.struct("_doc", "_first", "_end")).alias("_one")), "span-texts")
    repeated = common.join(wholes.filter("_copies > 1"), ["_bucket", "_whole"], "left_semi").select("_doc", "_first", "_end")
    others = wholes.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_texts")).filter("_texts > 1")
    undecided = store(wholes.join(others, "_bucket").select("_bucket", "_one.*", (F.col("_texts") > BUCKET).alias("_large")),
                      "undecided-spans")

    def opened(some: DataFrame) -> DataFrame:
        """The documents in which some of the undecided spans lie, with these."""
        spans_of = some.groupBy("_doc").agg(F.collect_list(F.struct("_bucket", "_first", "_end")).alias("_undecided"))
        return split_by_keys(texts, spans_of, "_doc")[0].join(spans_of, "_doc").select("_doc", "_text", "_undecided")

    sorted_here = (opened(undecided.filter("not _large"))
                   .mapInArrow(_span_texts(length), f"_doc {doc_type}, _bucket long, _first long, _bytes binary")
                   .repartition("_bucket").sortWithinPartitions("_bucket")
                   .mapInArrow(_sorted_buckets(length), f"_doc {doc_type}, _first long, _end long"))
    suffixes = store(opened(undecided.filter("_large"))
                     .mapInArrow(_span_suffixes(length), f"_doc {doc_type}, _first long, _suffix long"), "suffixes")
    counted = suffixes.join(suffixes.groupBy("_suffix").count().filter("count > 1"), "_suffix").select(
        "_doc", "_first", (F.col("_first") + 1).alias("_end"))
    starts = store(repeated.union(sorted_here).union(counted).groupBy("_doc")
                   .agg(F.collect_list(F.struct("_first", "_end")).alias("_starts")), "repeated-starts")
    touched, untouched = split_by_keys(texts, starts, "_doc")
    kept = F.col("_text")
    whole = untouched.select(F.col("_doc.id").alias("_id"), F.length(kept).cast("long").alias("n_bytes"),
                             F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), kept.alias("kept"))
    return (touched.join(starts, "_doc", "left").select("_doc", "_text", "_starts")
            .mapInArrow(_cut(length), f"_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
            .union(whole).withColumnRenamed("_id", id_col))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a checksum of what is left."""
    return (remove_repeated(read_table(spark, data_dir, "documents"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
