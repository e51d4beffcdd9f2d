"""The settlement rules as column expressions, for one step from a known state.

The sequential fold lives in :mod:`kontor.operators.fold`. These expressions
decide a single transaction when the state before it is already a column:
the first transaction of a new account (state zero) or a stored ledger record
checked against its predecessor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.functions.money import round_half_down_cents
from kontor.schemas import (
    COMPLETED,
    CREDIT,
    DEBIT,
    FAILED,
    OUTCOME_CREDIT,
    OUTCOME_DEBIT,
    OUTCOME_INSUFFICIENT,
    OUTCOME_STALE,
    OUTCOME_UNMATCHED,
    REJECTED,
)


def outcome(balance: Column, mark: Column, ttype: Column, value: Column, stamp: Column) -> Column:
    """Outcome code of a transaction met with state ``(balance, mark)``."""
    return (F.when(mark > stamp, F.lit(OUTCOME_STALE))
            .when((ttype == F.lit(DEBIT)) & (balance < value), F.lit(OUTCOME_INSUFFICIENT))
            .when(ttype == F.lit(DEBIT), F.lit(OUTCOME_DEBIT))
            .when(ttype == F.lit(CREDIT), F.lit(OUTCOME_CREDIT))
            .otherwise(F.lit(OUTCOME_UNMATCHED)))


def status_for(code: Column) -> Column:
    return (F.when(code.isin(OUTCOME_CREDIT, OUTCOME_DEBIT), F.lit(COMPLETED))
            .when(code.isin(OUTCOME_INSUFFICIENT, OUTCOME_STALE), F.lit(REJECTED))
            .otherwise(F.lit(FAILED)))


def expected_balance(previous: Column, status: Column, ttype: Column, value: Column) -> Column:
    """Balance a recorded decision implies, given the balance before it.

    Rejections and failures keep the balance; a completed credit adds and a
    completed debit subtracts the amount, rounded to cents with halves toward
    zero. Any other status or type implies nothing (null).
    """
    return (F.when(status.isin(REJECTED, FAILED), previous)
            .when((status == F.lit(COMPLETED)) & (ttype == F.lit(CREDIT)),
                  round_half_down_cents(previous + value))
            .when((status == F.lit(COMPLETED)) & (ttype == F.lit(DEBIT)),
                  round_half_down_cents(previous - value)))
