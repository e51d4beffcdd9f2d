"""Batch settlement of account transactions.

Plan shape: one hash exchange on the account key, a sort on (account, order)
inside each partition, and a single pass of :func:`kontor.operators.fold.fold_arrays`
over the sorted Arrow batches (``mapInArrow``). The pass holds one account's
three-number state at a time, so memory does not grow with account size, and
the sort spills to disk when a partition is large. Accounts are independent,
so every filter on the account key may run before settlement and reach the
parquet scan; any other filter must run after it, or balances change.

Accounts with more than ``large_account`` rows are dealt by range instead, see
:mod:`kontor.operators.split`.

Stored balances enter the same exchange as one extra row per account that
sorts ahead of its transactions, so starting from a balance table costs no
join.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.money import balance_to_cents, cents_to_balance
from kontor.operators.fold import TYPE_CREDIT, TYPE_DEBIT, TYPE_OTHER, fold_arrays
from kontor.operators.split import LANES, PART, SUMMARY, UNMARKED, Lane, State, large_accounts, settle_ranges
from kontor.schemas import (
    CREDIT,
    DEBIT,
    LEDGER_COLUMNS,
    OUTCOME_NAMES,
    OUTCOME_REASON,
    OUTCOME_STATUS,
    VALUE_TYPE,
)

#: Rows above which an account is split over several tasks. One task settles as many in about ten seconds.
LARGE_ACCOUNT = 2_000_000

# Internal columns: stored-balance rows and their state, and the step's outputs.
_INIT, _B0, _M0, _U0 = "_init", "_b0", "_m0", "_u0"
_OUT, _BAL, _MARK, _UPD = "_outcome", "_bal", "_mark", "_upd"
_INPUTS_ONLY = [_INIT, _B0, _M0, _U0, PART]


def invalid_cause(account: str = "account_id", stamp: str = "processed_timestamp",
                  ttype: str = "transaction_type", value: str = "value") -> Column:
    """Why a transaction cannot be settled, or null when it can.

    A transaction needs an account and a producer time; a credit or debit
    also needs an amount. Rows of unknown type are settled (they fail).
    """
    return (F.when(F.col(account).isNull(), F.lit("no_account"))
            .when(F.col(stamp).isNull(), F.lit("no_timestamp"))
            .when(F.col(ttype).isin(CREDIT, DEBIT) & F.col(value).isNull(), F.lit("no_value")))


def split_valid(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transactions into settleable rows and a quarantine with a ``cause``."""
    marked = txns.withColumn("cause", invalid_cause())
    valid = marked.filter(F.col("cause").isNull()).drop("cause")
    quarantine = marked.filter(F.col("cause").isNotNull())
    return valid, quarantine


def type_code(c: Column | str = "transaction_type") -> Column:
    """Exact type match: 'credit' or ' DEBIT' are neither credit nor debit."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.when(col == F.lit(CREDIT), F.lit(TYPE_CREDIT))
            .when(col == F.lit(DEBIT), F.lit(TYPE_DEBIT))
            .otherwise(F.lit(TYPE_OTHER))).cast("byte")


def _ints(arr: pa.Array) -> np.ndarray:
    """An integer Arrow column as int64 numpy, nulls as 0."""
    return pc.fill_null(arr, 0).to_numpy(zero_copy_only=False).astype(np.int64, copy=False)


def _type_codes(arr: pa.Array) -> np.ndarray:
    credit = pc.fill_null(pc.equal(arr, CREDIT), False).to_numpy(zero_copy_only=False)
    debit = pc.fill_null(pc.equal(arr, DEBIT), False).to_numpy(zero_copy_only=False)
    return np.where(credit, TYPE_CREDIT, np.where(debit, TYPE_DEBIT, TYPE_OTHER)).astype(np.int64)


def _micros(arr: pa.Array) -> np.ndarray:
    """A DECIMAL(18,6) Arrow column as whole millionths (its unscaled value), nulls as 0.

    The unscaled value of a DECIMAL(18,6) is below 10**18, so the low 64 bits
    of each 128-bit little-endian slot hold it exactly.
    """
    words = np.frombuffer(arr.buffers()[1], dtype="<i8")
    low = words[2 * arr.offset: 2 * (arr.offset + len(arr))][::2]
    if arr.null_count:
        low = np.where(arr.is_valid().to_numpy(zero_copy_only=False), low, 0)
    return np.ascontiguousarray(low)


def _account_starts(keys: pa.Array, last_key: str | None) -> np.ndarray:
    """Which rows of a sorted batch begin another account; ``last_key`` is that of the row before."""
    starts = np.empty(len(keys), dtype=bool)
    starts[0] = keys[0].as_py() != last_key
    if len(keys) > 1:
        starts[1:] = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
    return starts


def _latest(columns: Sequence[pa.Array]) -> pa.Array:
    """Which rows of a sorted batch are not followed by one that is equal in all these columns."""
    n = len(columns[0])
    last = np.ones(n, dtype=bool)
    last[:-1] = False
    for c in columns:
        last[:-1] |= pc.fill_null(pc.not_equal(c.slice(1), c.slice(0, n - 1)), True).to_numpy(zero_copy_only=False)
    return pa.array(last)


class _Columns:
    """Reads what the fold needs from the Arrow batches of a prepared frame."""

    def __init__(self, names: list[str], stamp: str, clock: str):
        self.at = {n: i for i, n in enumerate(names)}
        self.stamp, self.clock = stamp, clock

    def rows(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Types, values, producer times and clock."""
        column = lambda name: batch.column(self.at[name])
        return [_type_codes(column("transaction_type")), _micros(column("value")), _ints(column(self.stamp)),
                _ints(column(self.clock))]

    def stored(self, batch: pa.RecordBatch) -> tuple[np.ndarray | None, list[np.ndarray] | None]:
        """Which rows are stored balances, and the states these hold; None without any."""
        if _INIT not in self.at:
            return None, None
        inits = pc.equal(batch.column(self.at[_INIT]), 1)
        if not pc.any(inits).as_py():
            return None, None
        return inits.to_numpy(zero_copy_only=False), [_ints(batch.column(self.at[c])) for c in (_B0, _M0, _U0)]


def _step_partition(key: str, names: list[str], stamp: str, clock: str, latest_per: Sequence[str],
                    starts_at: dict[int, State] | None = None):
    """Build the ``mapInArrow`` function for a partition sorted by (key, order).

    ``starts_at`` gives the state of a partition's first account where earlier
    partitions hold its first rows.
    """
    columns = _Columns(names, stamp, clock)
    passthrough = [n for n in names if n not in _INPUTS_ONLY]
    out_names = passthrough + [_OUT, _BAL, _MARK, _UPD]

    def run(batches):
        last_key, state = None, (0, 0, 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(columns.at[key])
            if last_key is None and starts_at:
                part = batch.column(columns.at[PART])[0].as_py()
                if part in starts_at:
                    last_key, state = keys[0].as_py(), starts_at[part]
            starts, (inits, opening) = _account_starts(keys, last_key), columns.stored(batch)
            last_key = keys[-1].as_py()
            out_o, out_b, out_m, out_u, state = fold_arrays(*columns.rows(batch), state, starts=starts, inits=inits,
                                                            opening=opening)
            arrays = [batch.column(columns.at[p]) for p in passthrough]
            arrays += [pa.array(out_o, pa.int8()), pa.array(out_b, pa.int64()),
                       pa.array(out_m, pa.int64()), pa.array(out_u, pa.int64())]
            out = pa.RecordBatch.from_arrays(arrays, names=out_names)
            if inits is not None:
                out = out.filter(pc.not_equal(out.column(len(passthrough)), 0))
            if latest_per and out.num_rows:
                out = out.filter(_latest([out.column(c) for c in latest_per]))
            if out.num_rows:
                yield out

    return run, passthrough


def _summarise_range(key: str, names: list[str], stamp: str, clock: str, start: State | None):
    """Build the ``mapInArrow`` function that sums up a sorted range for :mod:`kontor.operators.split`.

    The first account is followed from each assumed start balance, or from ``start``. The
    end is certain once another account or a stored balance was met.
    """
    columns = _Columns(names, stamp, clock)

    def run(batches):
        first_key = last_key = part = end = None
        lanes = [Lane(start)] if start else [Lane((balance, UNMARKED, 0)) for balance in LANES]
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(columns.at[key])
            if first_key is None:
                first_key = last_key = keys[0].as_py()
                part = batch.column(columns.at[PART])[0].as_py()
            starts, (inits, opening) = _account_starts(keys, last_key), columns.stored(batch)
            last_key, rows, own = keys[-1].as_py(), columns.rows(batch), 0
            if end is None:
                others = starts if inits is None else starts | inits
                own = int(np.argmax(others)) if others.any() else len(others)
                for lane in lanes:
                    lane.see(*[c[:own] for c in rows])
            if own < len(starts):
                rest = [c[own:] for c in rows]
                *_, end = fold_arrays(*rest, end or (0, 0, 0), starts=starts[own:],
                                      inits=None if inits is None else inits[own:],
                                      opening=None if inits is None else [c[own:] for c in opening])
        if first_key is not None:
            found = ([(True, None, None, None, None, *end)] if end else
                     [(False, lane.start, lane.need, lane.below, lane.earliest, *lane.state) for lane in lanes])
            rows = [(part, first_key, last_key, *row) for row in found]
            types = [pa.int32(), pa.string(), pa.string(), pa.bool_(), *[pa.int64()] * 7]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=[c.split()[0] for c in SUMMARY.split(", ")])

    return run


def settle_rows(valid: DataFrame, order_by: Sequence[str] = ("seq",), key: str = "account_id",
                opening: DataFrame | None = None, clock: str = "record_ts",
                num_partitions: int | None = None, large_account: int = LARGE_ACCOUNT,
                latest_per: Sequence[str] = ()) -> DataFrame:
    """Settle validated transactions; one output row per input row.

    With ``latest_per``, columns that include ``key``, all rows are settled but few are
    returned: the latest of each of their groups, and some earlier ones. Who needs only
    the latest row then aggregates as many rows as there are groups, about.

    ``valid`` holds at least ``key``, ``transaction_type``, ``value``
    (DECIMAL(18,6)), ``processed_timestamp``, the ``order_by`` columns
    (unique within an account) and ``clock``; other columns pass through
    unchanged. ``opening``, when given, holds a stored state per account
    (``current_balance``, ``last_update_timestamp``,
    ``last_transaction_update_id``; nulls count as 0). Added columns:
    ``_outcome`` (see :mod:`kontor.schemas`) and the state after the row as
    ``_bal`` (cents), ``_mark`` and ``_upd``.
    """
    order_by = list(order_by)
    keep = [c for c in valid.columns if c not in ("status", "reason")]
    tx = valid.select(*[F.col(c).cast(VALUE_TYPE).alias(c) if c == "value" else F.col(c) for c in keep])
    if opening is not None:
        fields = {f.name: f.dataType for f in tx.schema.fields}
        tx = tx.select("*", F.lit(0).cast("byte").alias(_INIT), *[F.lit(None).cast("long").alias(c)
                                                                   for c in (_B0, _M0, _U0)])
        op = opening.select(
            *[F.col(key) if c == key else F.lit(None).cast(fields[c]).alias(c) for c in keep],
            F.lit(1).cast("byte").alias(_INIT),
            F.coalesce(balance_to_cents("current_balance"), F.lit(0).cast("long")).alias(_B0),
            F.coalesce(F.col("last_transaction_update_id"), F.lit(0).cast("long")).alias(_M0),
            F.coalesce(F.col("last_update_timestamp"), F.lit(0).cast("long")).alias(_U0),
        )
        tx = tx.unionByName(op)
    in_order = ([F.col(_INIT).desc()] if opening is not None else []) + [F.col(c) for c in order_by]

    times = "processed_timestamp", clock
    step, passthrough = _step_partition(key, tx.columns, *times, latest_per)
    fields = {f.name: f for f in tx.schema.fields}
    out_schema = T.StructType(
        [fields[p] for p in passthrough]
        + [T.StructField(_OUT, T.ByteType()), T.StructField(_BAL, T.LongType()),
           T.StructField(_MARK, T.LongType()), T.StructField(_UPD, T.LongType())])
    large = large_accounts(valid, key, large_account)
    small = tx if large is None else tx.join(large, key, "left_anti").select(*tx.columns)
    dealt = small.repartition(num_partitions, key) if num_partitions else small.repartition(key)
    settled = dealt.sortWithinPartitions(key, *in_order).mapInArrow(step, out_schema)
    if large is not None:
        names = [*tx.columns, PART]
        settled = settled.union(settle_ranges(
            tx.join(large, key, "left_semi").select(*tx.columns), key, in_order,
            lambda start: _summarise_range(key, names, *times, start),
            lambda starts: _step_partition(key, names, *times, latest_per, starts)[0], out_schema, num_partitions))
    return settled


def _lookup(mapping: dict, c: str) -> Column:
    expr = None
    for code, value in mapping.items():
        expr = (F.when(F.col(c) == code, F.lit(value)) if expr is None
                else expr.when(F.col(c) == code, F.lit(value)))
    return expr


def status_of(c: str = _OUT) -> Column:
    return _lookup(OUTCOME_STATUS, c)


def reason_of(c: str = _OUT) -> Column:
    return _lookup(OUTCOME_REASON, c)


def outcome_name(c: str = _OUT) -> Column:
    return _lookup(OUTCOME_NAMES, c)


def ledger_columns(settled: DataFrame, clock: str = "record_ts",
                   lead: Sequence[str] = ("account_id", "seq")) -> list[Column]:
    """Decision columns of a settled frame, in ledger order."""
    base = {
        "status": status_of(),
        "reason": reason_of(),
        "processed_timestamp": F.col(clock),
        "current_balance": cents_to_balance(_BAL),
        "last_update_timestamp": F.col(_UPD),
        "last_transaction_update_id": F.col(_MARK),
    }
    cols = []
    for name in list(lead) + [c for c in LEDGER_COLUMNS if c not in ("account_id", "seq")
                              and (c in base or c in settled.columns)]:
        cols.append(base[name].alias(name) if name in base else F.col(name))
    return cols


def settle(txns: DataFrame, opening: DataFrame | None = None, num_partitions: int | None = None,
           carry: Sequence[str] = ("transaction_id",), latest_per: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Settle an account transaction table; returns ``(ledger, quarantine)``.

    ``txns`` has the columns of a transaction plus ``seq`` (arrival order,
    unique) and ``record_ts`` (arrival time, the settlement clock). Each
    account starts from its ``opening`` row when one is given, else from zero.
    The ledger has one row per valid transaction: the input ids, type and
    value, the new status and reason, ``processed_timestamp`` set to the
    clock, and the balance state after the row. Without ``transaction_id`` in
    ``carry``, ids are neither read nor returned. For ``latest_per`` see :func:`settle_rows`.
    """
    valid, quarantine = split_valid(txns)
    settled = settle_rows(valid.select("seq", "account_id", *carry, "transaction_type",
                                       "value", "processed_timestamp", "record_ts"),
                          opening=opening, num_partitions=num_partitions, latest_per=latest_per)
    return settled.select(*ledger_columns(settled)), quarantine


def settle_with_internals(txns: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Ledger columns plus the raw outcome code and input ``processed_timestamp``.

    Reports that need the producer time (stale lateness) or the outcome kind
    read these extra columns: ``outcome`` and ``input_timestamp``.
    """
    valid, _ = split_valid(txns)
    settled = settle_rows(
        valid.select("seq", "account_id", "transaction_id", "transaction_type", "value",
                     "processed_timestamp", "record_ts"),
        opening=opening)
    return settled.select(*ledger_columns(settled), "record_ts",
                          F.col("processed_timestamp").alias("input_timestamp"),
                          F.col(_OUT).alias("outcome"), F.col(_BAL).alias("balance_cents"))
