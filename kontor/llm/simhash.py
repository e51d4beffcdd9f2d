"""Near-duplicates by SimHash, found with BK-trees.

A BK-tree keeps each fingerprint below its parent under the Hamming distance
between the two. A search that allows ``r`` differing bits only follows the edges
within ``r`` of its own distance to the node.

One tree over a large corpus would fit no machine, so fingerprints are dealt into
shards. The 64 bits are cut into blocks; two fingerprints that differ in ``r`` bits
agree on all blocks but ``r``, and meet in the shard of that choice of blocks. A
shard that is still large is dealt again by the blocks of its remaining bits. What
is left then shares at least 48 bits, so no tree exceeds 65,536 nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.frames import Forest, components, join_groups, pin, retain, sorted_groups
from kontor.sources.tables import read_table

SEED = 42
BITS = 64
#: A shard with more fingerprints is dealt again by its remaining bits.
SHARD = 2048


def simhash(text: str | None, shingle: int) -> int:
    """The unsigned fingerprint of a text: a bit is 1 if over half the shingle hashes set it.

    Words are runs of characters other than ASCII white space, with A-Z lowered;
    every run of ``shingle`` words counts, repeats included. A shorter text is one
    shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(SEED)))
    n = len(hashes) // 8
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(n, BITS)
    # eight one-byte counters are added as one 64-bit word, in steps too short to overflow
    steps = np.add.reduceat(bits.view(np.uint64), np.arange(0, n, 255), axis=0)
    counts = steps.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprint(text: Column, shingle: int) -> Column:
    """:func:`simhash` as a column; the 64 bits are held in a signed long."""
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


class BKTree:
    """Fingerprints below their parent by Hamming distance."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        """Insert a value; one that is present already is left out."""
        self.values.append(value)
        self.children.append({})
        node, new = 0, len(self.values) - 1
        while new:
            distance = (value ^ self.values[node]).bit_count()
            if distance == 0:
                self.values.pop()
                self.children.pop()
                return
            below = self.children[node].setdefault(distance, new)
            if below == new:
                return
            node = below

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the values that differ from ``value`` in at most ``radius`` bits."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                found.append(node)
            children = self.children[node]
            if children:
                open_nodes.extend(children[d] for d in range(distance - radius, distance + radius + 1)
                                  if d in children)
        return found


def _masks(bits: range, radius: int) -> list[int]:
    """For each choice of all but ``radius`` blocks of ``bits``, the mask of the chosen blocks."""
    blocks = radius + 2
    edges = [bits.start + len(bits) * i // blocks for i in range(blocks + 1)]
    block = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - radius)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _search_shards(radius: int):
    def run(batches):
        for group in sorted_groups(batches, "shard"):
            values = group.column("fingerprint").to_pylist()
            tree, sets = BKTree(), Forest(len(values))
            a, b = [], []
            for i, value in enumerate(values):
                value &= (1 << BITS) - 1
                for j in tree.within(value, radius):
                    if sets.join(i, j):
                        a.append(values[j])
                        b.append(values[i])
                tree.add(value)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Links that close a circle within a shard are left out; the components are
    those of all links.
    """
    def dealt(df: DataFrame, key: list[Column], masks: list[int]) -> DataFrame:
        shards = F.array(*[F.xxhash64(*key, F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))))
                           for i, m in enumerate(masks)])
        return df.select("fingerprint", *(["mask"] if "mask" in df.columns else []),
                         F.posexplode(shards).alias("choice", "shard"))

    masks = _masks(range(BITS), radius)
    first = dealt(fingerprints.select("fingerprint"), [], masks)
    large = first.groupBy("shard").count().filter(F.col("count") > SHARD).select("shard", F.lit(True).alias("large"))
    first = first.join(large, "shard", "left")
    rest = []
    for i, mask in enumerate(masks):
        free = [b for b in range(BITS) if not mask >> b & 1]
        inner = [mask | sum(1 << free[b] for b in range(len(free)) if m >> b & 1)
                 for m in _masks(range(len(free)), radius)]
        rest.append(F.array(*[F.xxhash64("shard", F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))))
                              for k, m in enumerate(inner)]))
    again = F.element_at(F.array(*rest), F.col("choice") + 1)
    shards = first.select("fingerprint", F.explode(F.when(F.col("large"), again)
                                                   .otherwise(F.array("shard"))).alias("shard"))
    return (shards.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(_search_shards(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group. Null and blank texts have
    fingerprint 0 and are linked like others. A row without id belongs to its
    group but never names it, unless no row of the group has an id. Repeated rows
    give repeated rows. Other columns are not read; an empty table gives an empty
    result.
    """
    rows = pin(docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    distinct = pin(rows.groupBy("fingerprint").agg(F.min("_id").alias("_least")))
    roots = components(near_links(distinct, radius)).toDF("fingerprint", "root")
    named = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = named.groupBy("root").agg(F.min("_least").alias("component_id"))
    labels = named.join(groups, "root").select("fingerprint", "component_id")
    return join_groups(rows, labels, "fingerprint", "_id").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with the row of the smallest id of each near-duplicate group; same columns.

    Null ids come last. Rows that share an id but not the text are told apart.
    """
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    found = near_duplicates(docs.select(place.alias("_place"), F.col(text_col).alias("_text")), "_place", "_text", shingle, radius)
    return retain(docs, found.filter(F.col("_place") == F.col("component_id")), {"_place": place})


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near-duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
