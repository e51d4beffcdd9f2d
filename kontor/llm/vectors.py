"""Near-duplicate embeddings by random-hyperplane hashing, checked by their exact cosine.

The signs of a vector's products with random hyperplanes form a bucket number; vectors
at a small angle often agree on it. Several tables of hyperplanes make it near certain
that a pair meets somewhere. The bits per bucket grow with the number of vectors, so
that buckets stay small, and the tables with the bits, so that the share of pairs
found stays the same. Within a bucket every pair is compared in double precision, and
counted only in the first table that brings it together.

Equal vectors are compared once. A bucket that is still large is cut into chunks, and
every two chunks are compared by a task of their own, so no bucket is too large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.frames import components, join_groups, pin, sorted_groups
from kontor.sources.tables import read_table

COSINE = 0.95
#: Share of the pairs exactly at the limit that meet in a bucket; closer pairs meet more often.
RECALL = 0.99
BUCKET = 128
CHUNK = 1024


def tables_and_bits(vectors: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """How many tables of how many hyperplanes find ``recall`` of the pairs at ``cosine``."""
    bits = min(max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET))), 62)
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - agree)), bits


def _hashed(tables: int, bits: int):
    """Signature of each vector in every table."""
    def run(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, copies, vectors = batch.columns
            values = [np.array(v, np.float64) for v in vectors.to_pylist()]
            for size in sorted({len(v) for v in values}):
                rows = [i for i, v in enumerate(values) if len(v) == size]
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, tables * bits))
                unit = np.stack([values[i] for i in rows])
                unit /= np.abs(unit).max(axis=1, keepdims=True)  # else squares of extreme values overflow
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                signs = (unit @ planes[size] > 0).reshape(len(rows), tables, bits)
                signatures = signs @ (1 << np.arange(bits, dtype=np.int64))
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(take), copies.take(take), pa.array([u.tobytes() for u in unit], pa.binary()),
                     pa.array(list(signatures), pa.list_(pa.int64()))], names=["_id", "_copies", "_unit", "_signatures"])

    return run


def _linked_sets(near: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (first, other) that connect each component of a symmetric matrix."""
    unseen, pairs = near.any(axis=1), []
    while unseen.any():
        first = int(np.argmax(unseen))
        unseen[first] = False
        reached = near[first] & unseen
        while reached.any():
            found = np.flatnonzero(reached)
            pairs += [(first, int(i)) for i in found]
            unseen[found] = False
            reached = near[found].any(axis=0) & unseen
    return pairs


def _compared(cosine: float):
    """Links within each bucket: how many vectors each one is linked to, and pairs that connect them."""
    def run(batches):
        for group in sorted_groups(batches, "_bucket"):
            ids, copies = group.column("_id").to_numpy(), group.column("_copies").to_numpy()
            table, chunk = group.column("_table")[0].as_py(), group.column("_chunk").to_numpy()
            unit = np.frombuffer(b"".join(group.column("_unit").to_pylist()), np.float64).reshape(len(ids), -1)
            near = unit @ unit.T >= cosine
            np.fill_diagonal(near, False)
            if group.column("_across")[0].as_py():
                near &= chunk[:, None] != chunk[None, :]
            if near.any():
                signatures = np.array(group.column("_signatures").to_pylist())
                for earlier in range(table):
                    near &= signatures[:, None, earlier] != signatures[None, :, earlier]
            links = near @ copies.astype(np.float64)
            pairs = _linked_sets(near)
            rows = np.flatnonzero(links)
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids[rows], ids[[a for a, _ in pairs]]])),
                     pa.array([None] * len(rows) + [int(ids[b]) for _, b in pairs], pa.int64()),
                     pa.array(np.concatenate([links[rows].astype(np.int64), np.zeros(len(pairs), np.int64)]))],
                    names=["a", "b", "links"])

    return run


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and find the connected components.

    Returns one row per input row: ``id_col`` (a whole number), ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable) and ``kept`` (whether that
    is the row's own). Vectors that are null, empty or zero, or hold a null, NaN or
    infinite component, link with nothing; so do vectors of different length. Rows
    that repeat an id count like others. Other columns are not read; an empty table
    gives an empty result.
    """
    usable = (F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector_col, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(usable, F.lit(False)).alias("_usable"),
                          F.struct(F.xxhash64(F.lit(1), vector_col), F.xxhash64(F.lit(2), vector_col)).alias("_same"),
                          F.col(vector_col).alias("_vector"))
    distinct = pin(rows.filter("_usable").groupBy("_same")
                   .agg(F.min("_id").alias("_least"), F.count(F.lit(1)).alias("_copies"), F.first("_vector").alias("_vector"))
                   .withColumn("_number", F.monotonically_increasing_id()))
    tables, bits = tables_and_bits(distinct.count(), cosine)
    hashed = distinct.select("_number", "_copies", "_vector").mapInArrow(
        _hashed(tables, bits), "_id long, _copies long, _unit binary, _signatures array<long>")
    dealt = pin(hashed).select("*", F.posexplode("_signatures").alias("_table", "_signature"))
    large = (dealt.groupBy("_table", "_signature", F.length("_unit").alias("_length")).count()
             .filter(F.col("count") > CHUNK)
             .select("_table", "_signature", "_length", F.ceil(F.col("count") / CHUNK).cast("int").alias("_chunks")))
    cut = (dealt.withColumn("_length", F.length("_unit")).join(large, ["_table", "_signature", "_length"], "left")
           .withColumn("_chunks", F.coalesce("_chunks", F.lit(1)))
           .withColumn("_chunk", F.pmod(F.xxhash64("_id"), F.col("_chunks")).cast("int"))
           .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
           .withColumn("_bucket", F.xxhash64("_table", "_signature", "_length", F.least("_chunk", "_other"),
                                             F.greatest("_chunk", "_other")))
           .withColumn("_across", F.col("_chunk") != F.col("_other")))
    # a chunk's own rows also stand in its blocks with other chunks, where only pairs across count
    found = pin(cut.select("_bucket", "_table", "_id", "_copies", "_unit", "_signatures", "_chunk", "_across")
                .repartition("_bucket").sortWithinPartitions("_bucket")
                .mapInArrow(_compared(cosine), "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("_number")).agg(F.sum("links").alias("_links"))
    roots = components(found.filter("b is not null")).toDF("_number", "_root")
    named = (distinct.drop("_vector").join(counts, "_number", "left").join(roots, "_number", "left")
             .withColumn("_root", F.coalesce("_root", "_number")))
    least = named.groupBy("_root").agg(F.min("_least").alias("component_id"))
    labels = named.join(least, "_root").select(
        "_same", "component_id", (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"))
    linked = join_groups(rows.filter("_usable").select("_id", "_same"), labels, "_same", "_id").select(
        "_id", "n_links", "component_id")
    alone = rows.filter("not _usable").select("_id", F.lit(0).cast("long").alias("n_links"),
                                              F.col("_id").alias("component_id"))
    return linked.union(alone).select(F.col("_id").alias(id_col), "n_links", "component_id",
                                      F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links and the component it belongs to."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
