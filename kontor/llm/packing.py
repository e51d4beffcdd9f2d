"""Packing documents into token sequences along a space-filling curve.

A document's token counts, hashed into a vector, are projected to a few dimensions.
Their position on a Hilbert curve is its sort key, so documents with similar wording
stand near each other. Documents are sorted by that key over the whole corpus and
written one after the other into sequences of equal length. Only the end of each
range of the curve is left over; it is cut into lengths that need no padding.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.frames import store
from kontor.sources.tables import read_table

LENGTH = 1024
END = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before pairs of bytes are merged: English endings,
#: words, numbers and symbols with the space before them, and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Projected dimensions, and bits of the curve in each of them.
DIMENSIONS, CURVE_BITS = 4, 8
BUCKETS = 256
_ROWS = 256


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with whole coordinates below ``2**bits``.

    From the coarsest bit to the finest, each half space that a point lies in says
    how the curve is turned within it: coordinates are exchanged with the first one
    or their finer bits reversed. The Gray code of the turned bits is the position.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        half = 1 << level
        for i in range(dims):
            upper = (x[i] & half) > 0
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & (half - 1))
            x[0] ^= np.where(upper, half - 1, swapped)
            x[i] ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    x ^= turn
    position = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            position = position << 1 | (x[i] >> level) & 1
    return position


def curve_position(counts: np.ndarray) -> np.ndarray:
    """Sort keys of documents from their hashed token counts (one row each)."""
    signs = np.random.default_rng(0).permuted(np.tile([1.0, -1.0], (DIMENSIONS, counts.shape[1] // 2)), axis=1)
    vectors = np.sqrt(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    squashed = (np.tanh(2 * vectors @ signs.T) + 1) / 2
    return hilbert(np.minimum(squashed * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1), CURVE_BITS)


def encoder(ranks_path: str) -> tiktoken.Encoding:
    """The byte-pair encoder of a rank file: a token in base 64 and its id per line.

    The vocabulary's JSON file beside it names the tokens that are whole strings, such as
    an end-of-text mark.
    """
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)


def _tokenized(ranks_path: str):
    def run(batches):
        encode = functools.partial(encoder(ranks_path).encode, allowed_special="all")
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                tokens = [np.array([*encode(text or ""), END], "<u4") for text in part.column(1).to_pylist()]
                # the lowest byte of an id is its bucket
                counts = np.stack([np.bincount(t.view(np.uint8)[::4], minlength=BUCKETS) for t in tokens])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([t.tobytes() for t in tokens], pa.binary()),
                     pa.array(curve_position(counts), pa.int64())], names=["_id", "_tokens", "_curve"])

    return run


def _packed(length: int):
    def run(batches):
        sequence, offset = TaskContext.get().partitionId() << 32, 0
        rows: list[tuple] = []
        for batch in batches:
            for doc, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total, start = len(tokens) // 4, 0
                while start < total:
                    size = min(length - offset, total - start)
                    rows.append((doc, start, size, tokens[4 * start:4 * (start + size)], total, sequence, offset))
                    start, offset = start + size, offset + size
                    if offset == length:
                        yield from _arrow(rows, batch.schema.field(0).type)
                        sequence, offset, rows = sequence + 1, 0, []
        if rows:
            yield from _arrow(_recut(rows, sequence, offset), batch.schema.field(0).type)

    return run


def _recut(rows: list[tuple], sequence: int, total: int) -> Iterator[tuple]:
    """Cut the last, unfinished sequence into ones whose lengths are powers of two."""
    room, offset = 1 << (total.bit_length() - 1), 0
    for doc, start, size, tokens, doc_tokens, _, _ in rows:
        while size:
            if offset == room:
                total -= room
                room, offset, sequence = 1 << (total.bit_length() - 1), 0, sequence + 1
            part = min(size, room - offset)
            yield doc, start, part, tokens[:4 * part], doc_tokens, sequence, offset
            start, size, tokens, offset = start + part, size - part, tokens[4 * part:], offset + part


def _arrow(rows, id_type) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*rows))
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                     names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = LENGTH) -> DataFrame:
    """Tokenize texts and pack them into sequences of ``length`` ids, a power of two.

    Every document ends with the id 0. Returns one row per piece of a document:
    ``id_col``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Only sequences at the end of a range of the curve are
    shorter; their lengths are powers of two. Null and empty texts are one id 0.
    Repeated rows are packed as often as they occur. An empty table gives an empty
    result. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    # tokenizing is the main cost, and sorting by range reads its input twice
    tokenized = store(docs.select(id_col, text_col).mapInArrow(
        _tokenized(vocabulary), f"_id {id_type}, _tokens binary, _curve long"), "tokens")
    order = [F.col("_curve"), F.xxhash64("_id"), F.col("_id")]
    along = tokenized.repartitionByRange(*order).sortWithinPartitions(*order).select("_id", "_tokens")
    return along.mapInArrow(_packed(length), f"id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                             "sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every packed document, with a checksum of its token ids."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def packed_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """:func:`pack` with a CRC-32 in place of the ids.

    ``tokenizers`` is the folder of the vocabulary file, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return (pack(docs, os.path.join(folder, VOCABULARY))
            .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
