"""Settlement that holds transactions back, so that late ones still settle in the producer's order.

A transaction is due once it has arrived and a set time has passed since it was made.
Arrival times never fall, so everything due before the newest arrival can be settled: no
later row can come in before it. A micro-batch keeps the rows that still wait as a table of
its own, and the balances it changed as a share. It reads those of the batch before, so a
retry or a restart finds what it needs, and nothing settles twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kontor.operators.settle import ledger_columns, settle_rows, split_valid
from kontor.schemas import LEDGER_COLUMNS, STATE_FIELDS
from kontor.sources.tables import is_committed, write_table
from kontor.streaming.counts import read_shares, write_share
from kontor.streaming.settle import run_stream

#: Rows settle in this order; the due time has replaced the time of arrival.
DUE_ORDER = ["record_ts", "processed_timestamp", "seq"]
_ROW = ["account_id", "seq", "transaction_id", "transaction_type", "value", "processed_timestamp", "record_ts"]


def _newest_states(shares: DataFrame) -> DataFrame:
    return shares.groupBy("account_id").agg(F.max_by(F.struct(*STATE_FIELDS, "batch"), "batch").alias("_last")).select(
        "account_id", "_last.*")


def _settle(due: DataFrame, work: str, batch_id: int) -> None:
    """Settle rows that are due, from the balances that the batches before left."""
    spark, opening = due.sparkSession, None
    if batch_id:
        accounts = due.select("account_id").distinct()
        opening = read_shares(spark, f"{work}/balances", lambda shares: _newest_states(
            shares.join(accounts, "account_id", "left_semi")), batch_id - 1)
    settled = settle_rows(due, order_by=DUE_ORDER, opening=opening)
    path = write_table(settled.select(*ledger_columns(settled), F.struct(*DUE_ORDER).alias("_place")),
                       f"{work}/ledger/batch={batch_id}", replace=True)
    states = spark.read.parquet(path).groupBy("account_id").agg(F.max_by(F.struct(*STATE_FIELDS), "_place").alias("_last"))
    write_share(states.select("account_id", "_last.*", F.lit(batch_id).alias("batch")), batch_id, f"{work}/balances", _newest_states)


def settle_after_wait(stream: DataFrame, checkpoint: str, work: str, wait_ms: int, every: str | None = None) -> StreamingQuery:
    """Settle a stream of transactions ``wait_ms`` after they were made, or when they arrive if that is later.

    ``stream`` has the columns of a transaction, ``seq`` and ``record_ts``. Writes
    ``{work}/ledger`` and ``{work}/quarantine``. The due time is the clock of the decisions.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        spark, due = batch.sparkSession, F.greatest("record_ts", F.col("processed_timestamp") + wait_ms)
        rows = batch.select(*_ROW, due.alias("_due"), F.col("record_ts").alias("_arrived"))
        if batch_id:
            waited = spark.read.parquet(f"{work}/waiting/batch={batch_id - 1}")
            rows = rows.unionByName(waited.withColumn("_due", F.col("record_ts")), allowMissingColumns=True)
        # on disk, so that the steps below share one reading and keep their memory
        rows.persist(StorageLevel.DISK_ONLY)
        try:
            newest = rows.agg(F.max("_arrived")).first()[0]
            valid, quarantine = split_valid(rows)
            write_table(quarantine.select(*_ROW, "cause"), f"{work}/quarantine/batch={batch_id}", replace=True)
            valid = valid.select(*_ROW[:-1], F.col("_due").alias("record_ts"))
            is_due = F.coalesce(F.col("record_ts") < F.lit(newest), F.lit(False))
            write_table(valid.filter(~is_due), f"{work}/waiting/batch={batch_id}", replace=True)
            _settle(valid.filter(is_due), work, batch_id)
        finally:
            rows.unpersist()

    return run_stream(stream, checkpoint, take_in, every)


def settle_waiting(spark: SparkSession, work: str) -> None:
    """Settle the rows that still wait when a stream has ended for good."""
    last = 0
    while is_committed(spark, f"{work}/waiting/batch={last + 1}"):
        last += 1
    _settle(spark.read.parquet(f"{work}/waiting/batch={last}"), work, last + 1)


def read_ledger(spark: SparkSession, work: str) -> DataFrame:
    """All decisions so far."""
    return spark.read.parquet(f"{work}/ledger/batch=*").select(*LEDGER_COLUMNS)
