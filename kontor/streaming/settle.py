"""Streaming settlement with per-account state.

Rows are grouped by buckets of accounts and handed to ``applyInPandasWithState``,
so a micro-batch pays for a limited number of calls, however many accounts it
touches. The state per account is three integers (balance in cents, mark, update
time), kept in the query's checkpoint and never expired: an account's balance is
needed for as long as the account exists. No watermark is used. A late
transaction is judged by the stale rule, so no row is dropped for lateness.

Rows that cannot be settled travel through the same operator and come out
with their ``cause`` and no decision; the state is untouched. Each micro-batch
then goes to :func:`write_micro_batch`, which writes the ledger and the
quarantine into folders named after the batch id. A retried batch replaces
its own folders instead of adding rows.

Within a micro-batch the rows of one account are sorted by the order
columns before the fold; across micro-batches, arrival order is batch order.
Micro-batch size is bounded by the source (``maxFilesPerTrigger`` or
``maxOffsetsPerTrigger``), which also bounds the rows one group holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from kontor.functions.money import balance_to_cents, cents_to_balance, micros_to_value, to_micros
from kontor.operators.fold import fold_rows
from kontor.operators.settle import _BAL, _MARK, _OUT, _UPD, invalid_cause, ledger_columns, type_code
from kontor.schemas import VALUE_TYPE

_TY, _V, _T, _C = "_ty", "_v", "_t", "_c"
#: Whether a transaction has an amount.
_GIVEN = "_given"
_OPENING, _BUCKET = "_opening", "_bucket"
#: Marks the row with which an account, unknown before, began.
OPENED = "_opened"
#: Groups over which accounts are dealt. It must stay the same for the life of a checkpoint.
BUCKETS = 512
#: Least number of tasks that share the buckets, should few cores have joined when a stream first starts.
LEAST_TASKS = 16
_PARTITIONS, _CHECKSUMS = "spark.sql.shuffle.partitions", "spark.sql.streaming.checkpoint.fileChecksum.enabled"


def _state_schema(account: T.DataType) -> T.StructType:
    """State of one bucket: as many entries in each column as accounts were seen."""
    return T.StructType([
        T.StructField("account_id", T.ArrayType(account)),
        T.StructField("current_balance_cents", T.ArrayType(T.LongType())),
        T.StructField("last_transaction_update_id", T.ArrayType(T.LongType())),
        T.StructField("last_update_timestamp", T.ArrayType(T.LongType())),
    ])


def _stateful_fold(order_by: Sequence[str], key: str, names: list[str]):
    """The fold of one bucket of a micro-batch, from the states that its accounts have kept."""

    def run(_, frames, state):
        frames = [f for f in frames if len(f)]
        if not frames:
            return
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        known = {a: tuple(kept) for a, *kept in zip(*state.get)} if state.exists else {}
        before = len(known)
        stored = rows[_OPENING].to_numpy()
        if stored.any():
            # a stored balance opens an account; from then on only the stream's own state counts
            for account, *kept in zip(*[rows[c].to_numpy()[stored].tolist() for c in (key, _V, _T, _C)]):
                known.setdefault(account, tuple(kept))
            rows = rows[~stored].reset_index(drop=True)
        n = len(rows)
        accounts, ids = pd.factorize(rows[key])
        order = np.lexsort([*[rows[c].to_numpy() for c in reversed(order_by)], accounts])
        at = np.flatnonzero((rows["cause"] == "").to_numpy()[order])
        pick = order[at]
        result = np.zeros((4, n), dtype="int64")
        opened = np.zeros(n, dtype=bool)
        if len(pick):
            edges = [0, *(np.flatnonzero(np.diff(accounts[pick])) + 1).tolist(), len(pick)]
            columns = [rows[c].to_numpy()[pick].astype("int64").tolist() for c in (_TY, _V, _T, _C)]
            found = [[], [], [], []]
            for first, end in zip(edges[:-1], edges[1:]):
                account = ids[accounts[pick[first]]]
                opened[at[first]] = account not in known
                *decided, known[account] = fold_rows(*[c[first:end] for c in columns], known.get(account, (0, 0, 0)))
                for column, part in zip(found, decided):
                    column += part
            result[:, at] = found
        if len(pick) or len(known) > before:
            state.update((list(known), *map(list, zip(*known.values()))))
        if n:
            out = {c: rows[c].to_numpy()[order] for c in names}
            out.update({_OUT: result[0].astype("int8"), _BAL: result[1], _MARK: result[2], _UPD: result[3], OPENED: opened})
            yield pd.DataFrame(out)

    return run


def _bucket(number: Column) -> Column:
    return F.pmod(number, F.lit(BUCKETS)).cast("int").alias(_BUCKET)


def settle_stream(stream: DataFrame, order_by: Sequence[str] = ("seq",), key: str = "account_id",
                  clock: str = "record_ts", carry: Sequence[str] | None = None,
                  opening: DataFrame | None = None) -> DataFrame:
    """Settle a streaming frame of transactions; emits decisions and quarantined rows.

    ``opening``, a stream of stored balances, gives the state that an account starts
    from. It is read with the first micro-batch; without a row there, or when the
    account is known already, nothing changes.

    ``stream`` has the transaction columns, ``clock`` and the ``order_by``
    columns; it may already hold a ``cause`` column (decoding problems). The
    result carries ``cause`` (null for decisions), the ``carry`` columns and
    the internal outcome and state columns read by :func:`decisions`.
    """
    if "cause" not in stream.columns:
        stream = stream.withColumn("cause", invalid_cause())
    else:
        stream = stream.withColumn("cause", F.coalesce(F.col("cause"), invalid_cause()))
    carry = list(carry or [])
    base = [key, "transaction_id", "transaction_type", "value", "processed_timestamp", clock, "cause"]
    names = list(dict.fromkeys(list(order_by) + base + carry))
    # pandas is slow with decimals and with columns of nulls: amounts pass through the fold as whole numbers,
    # and a missing cause as an empty text
    amount = F.col("value").cast(VALUE_TYPE)
    passed = [n for n in names if n not in ("value", "cause")]
    prepared = stream.select(
        *passed,
        F.coalesce("cause", F.lit("")).alias("cause"),
        amount.isNotNull().alias(_GIVEN),
        type_code().alias(_TY),
        F.coalesce(to_micros(amount), F.lit(0).cast("long")).alias(_V),
        F.coalesce(F.col("processed_timestamp"), F.lit(0).cast("long")).alias(_T),
        F.coalesce(F.col(clock).cast("long"), F.lit(0).cast("long")).alias(_C),
        F.lit(False).alias(_OPENING),
        # rows that cannot be settled touch no state; they are dealt evenly, so that no bucket gathers them all
        _bucket(F.when(F.col("cause").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(*order_by))),
    )
    if opening is not None:
        zero = F.lit(0).cast("long")
        known = {key: F.col(key), _TY: F.lit(0).cast("byte"), _OPENING: F.lit(True), _GIVEN: F.lit(False),
                 _BUCKET: _bucket(F.xxhash64(key)),
                 _V: F.coalesce(balance_to_cents("current_balance"), zero),
                 _T: F.coalesce("last_transaction_update_id", zero), _C: F.coalesce("last_update_timestamp", zero)}
        prepared = prepared.union(opening.select(
            *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in prepared.schema.fields]))
    fields = {f.name: f for f in prepared.schema.fields}
    passed += ["cause", _GIVEN, _V]
    out_schema = T.StructType(
        [fields[n] for n in passed]
        + [T.StructField(_OUT, T.ByteType()), T.StructField(_BAL, T.LongType()),
           T.StructField(_MARK, T.LongType()), T.StructField(_UPD, T.LongType()), T.StructField(OPENED, T.BooleanType())])
    settled = prepared.groupBy(_BUCKET).applyInPandasWithState(
        _stateful_fold(list(order_by), key, passed), out_schema, _state_schema(fields[key].dataType), "append",
        GroupStateTimeout.NoTimeout)
    restored = {"value": F.when(F.col(_GIVEN), micros_to_value(_V)), "cause": F.nullif(F.col("cause"), F.lit(""))}
    return settled.select(*[restored[n].alias(n) if n in restored else n for n in names], _OUT, _BAL, _MARK, _UPD, OPENED)


def decisions(settled: DataFrame, lead: Sequence[str] = ("account_id", "seq"), clock: str = "record_ts") -> DataFrame:
    """Ledger rows of a settled micro-batch (rows without a cause)."""
    return settled.filter(F.col("cause").isNull()).select(*ledger_columns(settled, clock=clock, lead=lead))


def quarantined(settled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of a settled micro-batch that could not be settled, with their cause."""
    return settled.filter(F.col("cause").isNotNull()).select(*cols, "cause")


def write_micro_batch(batch: DataFrame, batch_id: int, outputs: dict[str, Callable[[DataFrame], DataFrame]],
                      roots: dict[str, str], watch: Sequence[Callable[[DataFrame, int], None]] = ()) -> None:
    """Write each output of a micro-batch into ``{root}/batch={batch_id}`` (idempotent).

    Then each function in ``watch`` sees the batch, while it is still held.
    """
    batch.persist()
    try:
        for name, make in outputs.items():
            make(batch).write.mode("overwrite").parquet(f"{roots[name].rstrip('/')}/batch={batch_id}")
        for see in watch:
            see(batch, batch_id)
    finally:
        batch.unpersist()


def run_stream(query_df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
               every: str | None = None) -> StreamingQuery:
    """Hand the stream's micro-batches to ``on_batch``.

    By default everything the source holds now is processed before this returns.
    With ``every``, an interval such as "10 seconds", the query runs on in the
    background until it is stopped.

    Every task saves its part of the state after every micro-batch, however little it holds.
    So a new checkpoint is dealt over two tasks a core, or ``spark.sql.shuffle.partitions``
    if that is less; this number then stays for the life of the checkpoint.

    The state is saved without Spark's checksum files. Two executors that have both held a part
    of it may save the same snapshot at the same time. Either file is right, but the checksum
    that stays can be that of the other one, and the next task to read it would fail.
    """
    spark = query_df.sparkSession
    writer = query_df.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    usual = {setting: spark.conf.get(setting) for setting in (_PARTITIONS, _CHECKSUMS)}
    spark.conf.set(_PARTITIONS, min(int(usual[_PARTITIONS]), max(LEAST_TASKS, 2 * spark.sparkContext.defaultParallelism)))
    spark.conf.set(_CHECKSUMS, "false")
    try:
        query = writer.start()  # takes its own copy of the settings
    finally:
        for setting, value in usual.items():
            spark.conf.set(setting, value)
    if not every:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Everything written by the micro-batches below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/batch=*")


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per-account balances held in a settlement query's checkpointed state."""
    raw = spark.read.format("statestore").load(checkpoint)
    value = "value.groupState" if "groupState" in raw.schema["value"].dataType.fieldNames() else "value"
    columns = ["account_id", "current_balance_cents", "last_update_timestamp", "last_transaction_update_id"]
    states = raw.select(F.inline(F.arrays_zip(*[F.col(f"{value}.{c}").alias(c) for c in columns])))
    return states.select("account_id", cents_to_balance("current_balance_cents").alias("current_balance"), *columns[2:])
