"""Synthetic transaction tables of any size over the stored accounts.

Every random draw is a hash of (row id, seed), so the same parameters give
the same rows however the job is partitioned, and generation scales out with
``spark.range``. Accounts are numbered 0..K-1 by a range-split scan and each
row picks one by hash, which spreads rows evenly over the accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.ids import ulid
from kontor.functions.money import round_half_up_cents
from kontor.operators.scan import exclusive_scan
from kontor.schemas import CREDIT, DEBIT, VALUE_TYPE
from kontor.sources.tables import read_table

START_MS = 1767571200000  # 2026-01-05 00:00 UTC
_UNIT = 1 << 53


def _uniform(seed_col: int, seed: int):
    """A uniform draw on [0, 1) from the row id and a seed."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(seed_col)), F.lit(_UNIT)) / F.lit(float(_UNIT))


def transactions(spark: SparkSession, accounts: DataFrame, rows: int, seed: int = 42,
                 start_ms: int = START_MS) -> DataFrame:
    """``rows`` transactions over the distinct ``account_id`` values of ``accounts``."""
    numbered = exclusive_scan(accounts.select("account_id").distinct(), None, ["account_id"],
                              {"account_no": ("count", None)})
    count = numbered.count()
    if count == 0:
        raise ValueError("no accounts to generate transactions for")
    picks = spark.range(rows).select(
        "id",
        F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(0)), F.lit(count)).alias("account_no"),
        F.when(_uniform(1, seed) < F.lit(0.5), F.lit(CREDIT)).otherwise(F.lit(DEBIT)).alias("transaction_type"),
        round_half_up_cents((_uniform(2, seed) * F.lit(10000)).cast("decimal(18,6)")).cast(VALUE_TYPE).alias("value"),
        (F.lit(start_ms) + F.col("id") + F.lit(1)).alias("processed_timestamp"),
    )
    joined = picks.join(numbered, "account_no")
    return joined.select(
        F.col("id").alias("seq"), "account_id",
        ulid(F.col("processed_timestamp"), F.col("account_id")).alias("transaction_id"),
        "transaction_type", "value",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("reason"),
        "processed_timestamp", F.col("processed_timestamp").alias("record_ts"),
    )


def generate_transactions(spark: SparkSession, data_dir: str, rows: int = 1_000_000, seed: int = 42,
                          start_ms: int = START_MS) -> DataFrame:
    """Synthetic transactions over the accounts of the stored balance table."""
    return transactions(spark, read_table(spark, data_dir, "opening_balances"), rows, seed, start_ms)

