"""Skew-safe running aggregates per key: position, running maximum, previous value.

``Window.partitionBy(key).orderBy(...)`` puts every row of a key into one
task, so one busy account (or one log partition) serialises the whole job. The
scan here splits the work by *range* instead:

1. ``repartitionByRange(key, *order)`` samples the full sort key, so the rows
   of a hot key are spread over several partitions in order;
2. each partition computes the exclusive aggregate of its own rows
   (vectorised over Arrow batches, carrying across batch edges);
3. a partition only misses the rows of its *first* key that sit in earlier
   partitions. One row per (partition, key) is aggregated, and the carry for
   each partition's first key comes from a window over that small table. The
   carries number at most one per partition, a proven bound, so they are
   broadcast back.

The local results are checkpointed before step 3, which cuts lineage and pins
each row to its partition id.

Supported operations (all exclusive of the current row):
``count`` (rows before it), ``max`` (largest earlier value, nulls ignored), ``sum``
(nulls and no rows count as 0) and ``last`` (value of the directly preceding row).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.session import checkpoint_root

_PID, _KEY, _LCNT = "_scan_pid", "_scan_key", "_scan_lcnt"
_INT64 = {pa.int64(): pd.Int64Dtype()}


def _local_scan(names: list[str], specs: Mapping[str, tuple[str, str | None]]):
    idx = {n: i for i, n in enumerate(names)}

    def run(batches):
        pid = TaskContext.get().partitionId()
        last_key = None
        carry_cnt = 0
        carry = {out: None for out in specs}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = batch.column(idx[_KEY])
            starts = np.zeros(n, dtype=bool)
            starts[0] = keys[0].as_py() != last_key
            if n > 1:
                starts[1:] = pc.not_equal(keys.slice(1), keys.slice(0, n - 1)).to_numpy(
                    zero_copy_only=False)
            run_id = np.cumsum(starts)  # run 0 continues the previous batch's key
            positions = np.arange(n)
            run_first = np.maximum.accumulate(np.where(starts, positions, 0))
            lcnt = positions - run_first
            cont = run_id == 0
            lcnt = lcnt + np.where(cont, carry_cnt, 0)
            arrays = list(batch.columns)
            new_names = list(names)
            for out, (op, src) in specs.items():
                if op == "count":
                    continue
                s = batch.column(idx[src]).cast(pa.int64()).to_pandas(types_mapper=_INT64.get)
                grouped = s.groupby(run_id)
                if op == "max":
                    running = grouped.cummax().groupby(run_id).ffill()
                    excl = running.groupby(run_id).shift(1)
                    if carry[out] is not None and cont.any():
                        excl.loc[cont] = excl.loc[cont].fillna(carry[out]).clip(lower=carry[out])
                    tail = s[run_id == run_id[-1]].max()
                    prev = carry[out] if run_id[-1] == 0 else None
                    carry[out] = _combine_max(prev, None if pd.isna(tail) else int(tail))
                elif op == "sum":
                    s = s.fillna(0)
                    excl = s.groupby(run_id).cumsum() - s
                    excl.loc[cont] += carry[out] or 0
                    tail = int(s[run_id == run_id[-1]].sum())
                    carry[out] = tail + (carry[out] or 0 if run_id[-1] == 0 else 0)
                else:
                    excl = grouped.shift(1)
                    if run_id[0] == 0 and n and not starts[0]:
                        excl.iloc[0] = carry[out] if carry[out] is not None else pd.NA
                    carry[out] = None if pd.isna(s.iloc[-1]) else int(s.iloc[-1])
                arrays.append(pa.array(excl.astype("Int64"), type=pa.int64()))
                new_names.append(out)
            for out, (op, _) in specs.items():
                if op == "count":
                    arrays.append(pa.array(lcnt, type=pa.int64()))
                    new_names.append(out)
            arrays.append(pa.array(lcnt, type=pa.int64()))
            new_names.append(_LCNT)
            arrays.append(pa.array(np.full(n, pid, dtype=np.int32)))
            new_names.append(_PID)
            last_key = keys[n - 1].as_py()
            carry_cnt = int(lcnt[-1]) + 1
            yield pa.RecordBatch.from_arrays(arrays, names=new_names)

    return run


def _combine_max(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)


def exclusive_scan(df: DataFrame, key: str | None, order: Sequence[str],
                   specs: Mapping[str, tuple[str, str | None]],
                   num_partitions: int | None = None) -> DataFrame:
    """Add one column per spec: an aggregate over the earlier rows of the same key.

    ``order`` must be unique within a key. ``specs`` maps an output name to
    ``("count", None)``, ``("max", column)``, ``("sum", column)`` or ``("last", column)``;
    the columns are integral. ``key=None`` scans the whole
    frame as one sequence.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keyed = df.withColumn(_KEY, F.col(key) if key else F.lit(0))
    # without a fixed count, adaptive execution may merge small range partitions
    ranged = (keyed.repartitionByRange(num_partitions, _KEY, *order) if num_partitions
              else keyed.repartitionByRange(_KEY, *order))
    ranged = ranged.sortWithinPartitions(_KEY, *order)
    names = ranged.columns
    out_fields = list(ranged.schema.fields)
    for out, (op, _) in specs.items():
        if op != "count":
            out_fields.append(T.StructField(out, T.LongType()))
    for out, (op, _) in specs.items():
        if op == "count":
            out_fields.append(T.StructField(out, T.LongType()))
    out_fields += [T.StructField(_LCNT, T.LongType()), T.StructField(_PID, T.IntegerType())]
    local = ranged.mapInArrow(_local_scan(names, specs), T.StructType(out_fields)).checkpoint(eager=True)

    aggs = [F.count(F.lit(1)).alias("_c_cnt")]
    order_struct = F.struct(*order)
    for out, (op, src) in specs.items():
        if op == "max":
            aggs.append(F.max(src).alias(f"_c_{out}"))
        elif op == "sum":
            aggs.append(F.sum(src).alias(f"_c_{out}"))
        elif op == "last":
            aggs.append(F.max_by(src, order_struct).alias(f"_c_{out}"))
    per_part = local.groupBy(_PID, _KEY).agg(*aggs)
    before = Window.partitionBy(_KEY).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum("_c_cnt").over(before).alias("_carry_cnt")]
    for out, (op, _) in specs.items():
        if op == "max":
            carry_cols.append(F.max(f"_c_{out}").over(before).alias(f"_carry_{out}"))
        elif op == "sum":
            carry_cols.append(F.sum(f"_c_{out}").over(before).alias(f"_carry_{out}"))
        elif op == "last":
            carry_cols.append(F.last(f"_c_{out}").over(before).alias(f"_carry_{out}"))
    # At most one carried key per range partition, so this side is bounded by the partition count.
    carries = (per_part.select(_PID, _KEY, *carry_cols)
               .filter(F.col("_carry_cnt").isNotNull()))
    joined = local.join(F.broadcast(carries), [_PID, _KEY], "left")
    result_cols = []
    for c in df.columns:
        result_cols.append(F.col(c))
    for out, (op, _) in specs.items():
        if op == "count":
            result_cols.append((F.col(out) + F.coalesce(F.col("_carry_cnt"), F.lit(0))).alias(out))
        elif op == "max":
            result_cols.append(F.greatest(F.col(out), F.col(f"_carry_{out}")).alias(out))
        elif op == "sum":
            result_cols.append((F.col(out) + F.coalesce(F.col(f"_carry_{out}"), F.lit(0))).alias(out))
        else:
            result_cols.append(F.when(F.col(_LCNT) == 0, F.col(f"_carry_{out}"))
                               .otherwise(F.col(out)).alias(out))
    return joined.select(*result_cols)
