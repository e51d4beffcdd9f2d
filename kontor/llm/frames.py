"""Building blocks shared by the corpus operators: cuts, running totals, groups, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.session import checkpoint_root, new_work_dir

SLOTS = 1 << 20
SALTS = 16
#: A table of groups with more rows is joined by key instead of being broadcast.
BROADCAST_ROWS = 100_000


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Cuts the lineage, so that a lost executor costs a read and not the work
    before it, and fixes values such as row numbers that a second evaluation
    could change.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """:func:`pin` for large rows: a compressed table below the shared folder."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def slot(*keys: str) -> Column:
    """One of ``SLOTS`` numbers for the keys. Tables of slots are small enough to broadcast."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may occur in ``keys``, and rows whose key does not.

    Decided where the rows are read, so the second part needs no shuffle. Two keys may
    share a slot, so the first part can hold other rows too.
    """
    slots = F.broadcast(keys.select(slot(key).alias("_slot")).distinct())
    dealt = rows.withColumn("_slot", slot(key))
    return (dealt.join(slots, "_slot", "left_semi").drop("_slot"),
            dealt.join(slots, "_slot", "left_anti").drop("_slot"))


def retain(docs: DataFrame, kept: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """The rows of ``docs`` whose keys occur in ``kept``, one row for each key.

    ``keys`` maps columns of ``kept`` to expressions over ``docs``. Nulls match
    nulls. The result has the columns of ``docs``.
    """
    names = {k: f"_retain_{i}" for i, k in enumerate(keys)}
    keyed = docs.withColumns({names[k]: c for k, c in keys.items()})
    wanted = kept.select(*[F.col(k).alias(f"{n}_kept") for k, n in names.items()])
    same = [F.col(n).eqNullSafe(F.col(f"{n}_kept")) for n in names.values()]
    return keyed.join(wanted, same, "left_semi").dropDuplicates(list(names.values())).select(*docs.columns)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, row_id: str) -> DataFrame:
    """Join each row with its group, one row of ``groups`` per ``key``.

    A group may hold a third of all rows. Its rows are dealt over ``SALTS`` tasks
    by their ``row_id``, each of which gets a copy of the group's single row.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, "_salt"]).drop("_salt")


def join_few(rows: DataFrame, groups: DataFrame, key: str, row_id: str) -> DataFrame:
    """:func:`join_groups`, by broadcast if there are few enough groups."""
    if groups.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(groups), key)
    return join_groups(rows, groups, key, row_id)


def running_total(df: DataFrame, group: str, order: Sequence[str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the earlier rows of the same group.

    ``group`` is never null. Rows are split by range over (group, order), so a
    group that holds most rows is summed by many tasks; what each range adds to
    the later ones is a sum per range and group.
    """
    spread = pin(df.repartitionByRange(F.col(group), *[F.col(c) for c in order])
                 .withColumn("_range", F.spark_partition_id()))
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spread.groupBy("_range", group).agg(F.sum(amount).alias("_sum"))
               .select("_range", group, F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_carried")))
    return (spread.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(carried, ["_range", group])
            .withColumn(out, F.col("_inside") + F.col("_carried"))
            .drop("_range", "_inside", "_carried"))


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split Arrow batches that are sorted by ``key`` into one table for each key.

    Keys that occur once are skipped. Only the group at hand is held in memory.
    """
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts = np.concatenate([[0], edges])
        ends = np.concatenate([edges, [len(keys)]])
        if held and keys[0] != held_key:
            if sum(b.num_rows for b in held) > 1:
                yield pa.Table.from_batches(held)
            held = []
        if len(starts) > 1:
            held.append(batch.slice(0, int(ends[0])))
            if sum(b.num_rows for b in held) > 1:
                yield pa.Table.from_batches(held)
            for i in np.flatnonzero(ends[1:-1] - starts[1:-1] > 1) + 1:
                yield pa.Table.from_batches([batch.slice(int(starts[i]), int(ends[i] - starts[i]))])
            held = []
        held.append(batch.slice(int(starts[-1])))
        held_key = keys[-1]
    if sum(b.num_rows for b in held) > 1:
        yield pa.Table.from_batches(held)


class Forest:
    """Union-find over the positions ``0 .. n-1``."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, x: int) -> int:
        up = self.up
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    def join(self, a: int, b: int) -> bool:
        """Unite two sets; False if they were one already."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.up[max(a, b)] = min(a, b)
        return True


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: one row (node, root) per linked node.

    ``links`` has the long columns ``a`` and ``b``. Every round maps each node to
    the neighbour (or itself) that comes first in a random order, drawn anew per
    round, and contracts the graph. That removes a constant share of the nodes
    each time, however long the chains, so the rounds grow with the logarithm of
    the node count. The maps are then applied in turn from the last round back.
    Nodes with very many links are met by partial aggregates and by joins that
    Spark may split.
    """
    edges = pin(links.select("a", "b").filter("a <> b").distinct())
    maps: list[DataFrame] = []
    while not edges.isEmpty():
        place = lambda c: F.struct(F.xxhash64(F.lit(len(maps)), F.col(c)), F.col(c).alias("node"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        first = (both.groupBy(F.col("a").alias("node")).agg(F.min(place("b")).alias("_near"))
                 .select("node", F.least(F.col("_near"), place("node"))["node"].alias("root")))
        first = pin(first)
        maps.append(first)
        edges = pin(edges.join(first.toDF("a", "_a"), "a").join(first.toDF("b", "_b"), "b")
                    .filter("_a <> _b")
                    .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
    if not maps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = maps.pop()
    while maps:
        found = (maps.pop().join(found.toDF("root", "_next"), "root", "left")
                 .select("node", F.coalesce("_next", "root").alias("root")))
    return found
