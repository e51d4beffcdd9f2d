"""Streaming jobs over stored tables.

A table is replayed in arrival order: it is cut into slices by one job, each of about
``SLICE_ROWS`` rows in a few files; there are two at least. Half of them are handed over to a
landing folder. The streaming job takes them in, a micro-batch for each, and stops. Then the
rest arrives, and the job resumes from its checkpoint.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.times import utc_day
from kontor.plans import topics
from kontor.schemas import LEDGER_COLUMNS
from kontor.session import new_work_dir
from kontor.sources import codec
from kontor.sources.tables import hand_over, list_names, read_table
from kontor.streaming import counts, logs, waiting
from kontor.streaming import settle as stream

SLICE_ROWS = 1_000_000
SLICE_FILES = 16
#: How long transactions are held back for those made earlier: one day.
WAIT_MS = 86_400_000


def replay(table: DataFrame, order: Sequence[str], folder: str, take_in: Callable[[DataFrame], object],
           slice_rows: int = SLICE_ROWS, by: Column | None = None) -> None:
    """Let ``take_in`` process ``table`` as a stream of slices in the order of some columns, in two runs.

    One run keeps its state at hand between micro-batches; every further one would first read it all back.
    ``by`` gives the slice of each row as a whole number that rises with the order, and every slice
    a run of its own; without it, slices are of similar size.
    """
    spark, cut = table.sparkSession, f"{folder.rstrip('/')}_slices"
    slices = max(2, math.ceil(table.count() / slice_rows))
    number = F.floor(F.spark_partition_id() / SLICE_FILES) if by is None else by
    (table.repartitionByRange(slices * SLICE_FILES, *order).withColumn("_slice", number.cast("long"))
     .write.partitionBy("_slice").parquet(cut))
    found = sorted(int(n.partition("=")[2]) for n in list_names(spark, cut) if n.startswith("_slice="))
    if not found:
        table.limit(0).write.parquet(f"{folder}/slice000000")
    # a stream reads the oldest files first
    first, half = int(time.time()) - len(found) * SLICE_FILES, math.ceil(len(found) / 2)
    runs = [range(half), range(half, len(found))] if by is None else [range(i, i + 1) for i in range(len(found))]
    limit = {"maxFilesPerTrigger": SLICE_FILES} if by is None else {}
    for arriving in [r for r in runs if r] or [range(0)]:
        for i in arriving:
            hand_over(spark, f"{cut}/_slice={found[i]}", f"{folder}/slice{i:06d}", first + i * SLICE_FILES)
        take_in(spark.readStream.schema(table.schema).options(**limit).parquet(f"{folder}/slice*"))


def _settled(spark: SparkSession, data_dir: str, name: str, report: counts.Report | None = None) -> str:
    """Settle the transaction table as a stream; returns the folder of its outputs."""
    work = new_work_dir(spark, name)
    outputs = {"ledger": stream.decisions, "quarantine": lambda b: stream.quarantined(b, QUARANTINED)}
    roots = {k: f"{work}/{k}" for k in outputs}

    def write(batch: DataFrame, batch_id: int) -> None:
        stream.write_micro_batch(batch, batch_id, outputs, roots)
        if report:
            written = spark.read.parquet(f"{roots['ledger']}/batch={batch_id}")
            counts.keep_report(report, written, batch_id, f"{work}/report")

    replay(read_table(spark, data_dir, "account_txns"), ["seq"], f"{work}/landing",
           lambda rows: stream.run_stream(stream.settle_stream(rows), f"{work}/checkpoint", write))
    return work


#: What a row that cannot be settled needs in order to be repaired and sent again.
QUARANTINED = ["seq", "account_id", "transaction_id", "transaction_type", "value", "processed_timestamp", "record_ts"]


def settle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the transactions as a stream, stopped midway and resumed; the ledger written."""
    return stream.read_batches(spark, f"{_settled(spark, data_dir, 'settle_stream')}/ledger")


def read_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the whole stream, then read the balances held in its checkpointed state."""
    return stream.read_state(spark, f"{_settled(spark, data_dir, 'stream_state')}/checkpoint")


def _report(spark: SparkSession, data_dir: str, name: str, report: counts.Report) -> DataFrame:
    return counts.read_report(spark, f"{_settled(spark, data_dir, name, report)}/report", report)


def status_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per status, written after every micro-batch of the settlement stream."""
    return _report(spark, data_dir, "status_counts_stream", counts.STATUS_COUNTS)


def daily_outcome_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per UTC day and status, kept by the settlement stream."""
    return _report(spark, data_dir, "daily_outcome_counts_stream", counts.DAILY_OUTCOME_COUNTS)


def hourly_net_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted money flow per UTC hour, kept by the settlement stream."""
    return _report(spark, data_dir, "hourly_net_flow_stream", counts.HOURLY_NET_FLOW)


def coalesced_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest settled row per account and day, kept by the settlement stream."""
    table = _report(spark, data_dir, "coalesced_updates_stream", counts.COALESCED_UPDATES)
    return table.select("flush_day", *LEDGER_COLUMNS)


def _replay_log(spark: SparkSession, data_dir: str, name: str, work: str, take_in) -> None:
    replay(read_table(spark, data_dir, name), logs.RECORD_ORDER, f"{work}/landing", take_in)


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw transaction log as a stream into typed rows and quarantine."""
    work = new_work_dir(spark, "ingest")
    _replay_log(spark, data_dir, "txn_log", work, lambda rows: logs.ingest_transactions(
        rows, f"{work}/checkpoint", f"{work}/typed", f"{work}/quarantine"))
    return stream.read_batches(spark, f"{work}/typed")


def _settle_log(spark: SparkSession, data_dir: str, work: str, with_opening: bool = False, watch=()) -> DataFrame:
    roots = {k: f"{work}/{k}" for k in ("ledger", "quarantine", "ledger_log", "balance_log")}
    stored = None
    if with_opening:
        table = read_table(spark, data_dir, "opening_balances")
        table.write.parquet(f"{work}/opening")
        stored = spark.readStream.schema(table.schema).parquet(f"{work}/opening")
    _replay_log(spark, data_dir, "txn_log", work,
                lambda rows: logs.settle_topic(rows, f"{work}/checkpoint", roots, opening=stored, watch=watch))
    return stream.read_batches(spark, roots["ledger"])


def settle_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the raw transaction log end to end as a stream, writing ledger and keyed logs."""
    return _settle_log(spark, data_dir, new_work_dir(spark, "settle_topic_stream"))


def settlement_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same as a service that opens accounts from their stored balances."""
    return _settle_log(spark, data_dir, new_work_dir(spark, "settlement_service"), with_opening=True)


def latest_balances_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the compacted balance table from the raw balance log as a stream."""
    work = new_work_dir(spark, "latest_balances_stream")
    _replay_log(spark, data_dir, "balance_log", work, lambda rows: logs.compact_balances(
        rows, f"{work}/checkpoint", f"{work}/table", f"{work}/quarantine"))
    return logs.current_table(spark, f"{work}/table")


def settlement_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a running settlement received, quarantined and decided in each UTC hour, silent hours included.

    The counts are written after every micro-batch, beside the settlement's own outputs.
    """
    work = new_work_dir(spark, "settlement_monitor")
    _settle_log(spark, data_dir, work, watch=[
        lambda batch, batch_id: counts.keep_report(counts.SETTLEMENT_MONITOR, batch, batch_id, f"{work}/monitor")])
    found = counts.read_report(spark, f"{work}/monitor", counts.SETTLEMENT_MONITOR)
    hours = found.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).filter("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour"))
    return hours.join(found, "hour", "left").na.fill(0, counts.MONITORED)


def latest_result_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the raw log as a service that publishes each touched account's latest result once a day."""
    work = new_work_dir(spark, "latest_result_service")
    _replay_log(spark, data_dir, "txn_log", work, lambda rows: logs.publish_latest(rows, f"{work}/checkpoint", work))
    logs.publish_rest(spark, work)
    return spark.read.parquet(f"{work}/published/*/results").select(
        "account_id", "flush_day", "partition", "offset", *[c for c in LEDGER_COLUMNS if c not in ("account_id", "seq")],
        "settled")


def settlement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a streaming settlement that takes a day's records by partition with the batch run in order of time.

    A topic keeps its order within a partition only, so a stream may apply records of one
    account in another order than they were sent in, and accept others. Slices follow that
    order: they hold several days, or a part of one, by the number of records alone.
    """
    work = new_work_dir(spark, "settlement_drift")
    day = F.unix_date(utc_day(F.unix_millis("timestamp")))
    table, order = read_table(spark, data_dir, "txn_log").withColumn("_day", day), ["_day", "partition", "offset"]
    outputs = {"ledger": lambda b: stream.decisions(b, lead=("partition", "offset", "account_id")),
               "quarantine": lambda b: stream.quarantined(b, ["partition", "offset"])}
    replay(table, order, f"{work}/landing", lambda rows: stream.run_stream(
        stream.settle_stream(codec.decode_transactions(rows), order_by=order), f"{work}/checkpoint",
        lambda b, i: stream.write_micro_batch(b, i, outputs, {k: f"{work}/{k}" for k in outputs})))
    topics.settle_topic(spark, data_dir, work_dir=f"{work}/batch")
    batch = spark.read.parquet(f"{work}/batch/ledger").select(
        *logs.RECORD_ORDER, "account_id", F.col("current_balance").alias("batch_then"))
    streamed = stream.read_batches(spark, f"{work}/ledger").select(
        "partition", "offset", F.col("current_balance").alias("stream_then"))
    parted = F.col("batch_then") != F.col("stream_then")
    place = F.struct(*logs.RECORD_ORDER)
    first = F.struct("partition", "offset", "batch_then", "stream_then")
    return batch.join(streamed, ["partition", "offset"]).groupBy("account_id").agg(
        F.max_by("batch_then", place).alias("batch_balance"),
        F.max_by("stream_then", F.struct(day, "partition", "offset")).alias("stream_balance"),
        F.count_if(parted).alias("parted"), F.min_by(first, F.when(parted, place)).alias("_first")).select(
        "account_id", "batch_balance", "stream_balance", "parted", F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"), "_first.batch_then", "_first.stream_then")


def settle_after_wait(spark: SparkSession, data_dir: str, wait_ms: int = WAIT_MS) -> DataFrame:
    """Settle the transactions as a stream that holds each back for a time, in the producer's order."""
    work = new_work_dir(spark, "settle_after_wait")
    replay(read_table(spark, data_dir, "account_txns"), ["seq"], f"{work}/landing",
           lambda rows: waiting.settle_after_wait(rows, f"{work}/checkpoint", work, wait_ms))
    waiting.settle_waiting(spark, work)
    return waiting.read_ledger(spark, work)
