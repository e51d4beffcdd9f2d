"""Exact money arithmetic on decimal columns.

Balances are kept to cents and rounded after every accepted transaction with
halves going toward zero. Incoming amounts are rounded with halves going away
from zero. Both stay in decimal arithmetic: no value passes through a binary
floating point type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.schemas import BALANCE_TYPE, VALUE_TYPE

_HALF_CENT = Decimal("0.005")
_ONE_CENT = Decimal("0.01")
_ONE_MICRO = Decimal("0.000001")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_down_cents(c: Column | str) -> Column:
    """Round a decimal to two places, exact halves toward zero (0.015 -> 0.01)."""
    x = _col(c)
    return (F.when(x >= 0, F.ceil(x - F.lit(_HALF_CENT), 2))
            .otherwise(F.floor(x + F.lit(_HALF_CENT), 2))
            .cast(BALANCE_TYPE))


def round_half_up_cents(c: Column | str) -> Column:
    """Round a decimal to two places, exact halves away from zero (0.005 -> 0.01)."""
    return F.round(_col(c), 2).cast(BALANCE_TYPE)


def to_micros(c: Column | str) -> Column:
    """A DECIMAL(18,6) amount as a whole number of millionths (exact)."""
    return (_col(c) * F.lit(1_000_000)).cast("long")


def micros_to_value(c: Column | str) -> Column:
    """A whole number of millionths as DECIMAL(18,6)."""
    return (_col(c).cast("decimal(20,0)") * F.lit(_ONE_MICRO)).cast(VALUE_TYPE)


def cents_to_balance(c: Column | str) -> Column:
    """A whole number of cents as DECIMAL(18,2)."""
    return (_col(c).cast("decimal(20,0)") * F.lit(_ONE_CENT)).cast(BALANCE_TYPE)


def balance_to_cents(c: Column | str) -> Column:
    """A DECIMAL(18,2) balance as a whole number of cents."""
    return (_col(c) * F.lit(100)).cast("long")
