"""Jobs over the raw keyed logs: decoding, quarantine, encoding, publishing,
re-keying, staging, retention, compaction, audits and end-to-end settlement.

Each job takes the session and the folder holding the input tables (plus its
own parameters) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.rules import expected_balance
from kontor.functions.money import balance_to_cents, cents_to_balance
from kontor.functions.times import epoch_millis
from kontor.operators.scan import exclusive_scan
from kontor.operators.settle import ledger_columns, settle_rows
from kontor.plans.settlement import _opening, _txns, coalesced_updates, settle_batch
from kontor.schemas import (
    BALANCE_FIELDS,
    LEDGER_COLUMNS,
    RETENTION_MS,
    TOPIC_BALANCES,
    TOPIC_BY_ACCOUNT,
    TOPIC_LEDGER,
    TOPIC_TRANSACTIONS,
)
from kontor.session import new_work_dir
from kontor.sources import codec
from kontor.sources.logs import append_numbered, assign_offsets, partition_for, write_log
from kontor.sources.tables import read_table, write_table

TXN_LOG, BALANCE_LOG, LEDGER_LOG, POLICIES = "txn_log", "balance_log", "ledger_log", "topic_policies"
DEFAULT_AS_OF = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DECODED_COLUMNS = ["partition", "offset", "account_id", "transaction_id", "transaction_type", "value",
                   "status", "reason", "processed_timestamp", "record_ts"]
RECORD_ORDER = ["timestamp", "partition", "offset"]


def _micros(instant: dt.datetime) -> int:
    return int(instant.timestamp()) * 1_000_000 + instant.microsecond


def _log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def decoded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return codec.decode_transactions(_log(spark, data_dir, TXN_LOG))


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Quarantine layout: record id, cause and the payload as (repaired) UTF-8 text."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return decoded.filter(F.col("cause").isNotNull()).select("partition", "offset", "cause",
                                                             text.alias("payload"))


# ---------------------------------------------------------------- decoding


def decode_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed transactions of the raw transaction log; bad records are written to quarantine."""
    decoded = decoded_transactions(spark, data_dir)
    write_table(quarantine_rows(decoded), f"{out_dir or new_work_dir(spark, 'decode')}/quarantine")
    return decoded.filter(F.col("cause").isNull()).select(*DECODED_COLUMNS)


def quarantine_bad_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw transaction record that cannot be settled, with its cause, as a table."""
    bad = quarantine_rows(decoded_transactions(spark, data_dir))
    path = f"{out_dir or new_work_dir(spark, 'quarantine')}/quarantine"
    write_table(bad, path)
    return spark.read.parquet(path)


def decode_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed balance records (tombstones kept); broken records go to quarantine."""
    decoded = codec.decode_balances(_log(spark, data_dir, BALANCE_LOG))
    write_table(quarantine_rows(decoded.withColumnRenamed("value", "payload")),
                f"{out_dir or new_work_dir(spark, 'decode_balances')}/quarantine")
    return decoded.filter(F.col("cause").isNull()).select(
        "partition", "offset", F.col("key_text").alias("key"), "tombstone", *BALANCE_FIELDS)


def decode_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flat typed rows of stored ledger records; broken records go to quarantine."""
    decoded = codec.decode_ledger(_log(spark, data_dir, LEDGER_LOG))
    write_table(quarantine_rows(decoded), f"{out_dir or new_work_dir(spark, 'decode_ledger')}/quarantine")
    return decoded.filter(F.col("cause").isNull()).select("partition", "offset", *LEDGER_COLUMNS[:1],
                                                          *LEDGER_COLUMNS[2:])


# ---------------------------------------------------------------- encoding and publishing


def encode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions as keyed wire records: key = transaction id, value = JSON."""
    return _txns(spark, data_dir).select("seq", codec.utf8("transaction_id").alias("key"),
                                         codec.transaction_json().alias("value"))


def encode_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance table as keyed wire records for the compacted balance topic."""
    return _opening(spark, data_dir).select(codec.utf8("account_id").alias("key"),
                                            codec.balance_json().alias("value"))


def publish_transactions(spark: SparkSession, data_dir: str, log_root: str | None = None,
                         batch_id: str = "0") -> DataFrame:
    """Publish transactions to the transaction topic, keyed by transaction id.

    Every row is one record, resends included. The batch is written as one
    idempotent unit: writing the same batch id again replaces it.
    """
    records = encode_transactions(spark, data_dir)
    root = log_root or new_work_dir(spark, TOPIC_TRANSACTIONS)
    written = write_log(records, root, batch_id, TOPIC_TRANSACTIONS, order=["seq"])
    return written.select("key", "value", "topic", "partition")


def rekey_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable transaction records re-keyed by their payload's account id."""
    kept = decoded_transactions(spark, data_dir).filter(F.col("cause").isNull())
    return kept.select("partition", "offset", F.col("key").cast("string").alias("old_key"),
                       F.col("account_id").alias("key"), F.col("payload").alias("value"))


def stage_records(decoded: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Write usable records to the by-account log and read them back.

    Source partition and offset travel with each record, like headers. The
    staged offsets follow (record time, source partition, source offset).
    """
    kept = decoded.filter(F.col("cause").isNull()).select(
        F.col("account_id").alias("key_text"), codec.utf8("account_id").alias("key"),
        F.col("payload").alias("value"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), F.col("timestamp").alias("source_timestamp"))
    return write_log(kept, root, batch_id, TOPIC_BY_ACCOUNT,
                     order=["source_timestamp", "source_partition", "source_offset"],
                     timestamp=F.col("source_timestamp"))


def stage_by_account(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """Usable transaction records written to a by-account log of 10 partitions, read back."""
    staged = stage_records(decoded_transactions(spark, data_dir),
                           log_root or new_work_dir(spark, TOPIC_BY_ACCOUNT), "0")
    return staged.select("source_partition", "source_offset", F.col("key_text").alias("account_id"),
                         F.col("partition").alias("staged_partition"), F.col("offset").alias("staged_offset"))


# ---------------------------------------------------------------- retention and compaction


def retain_recent(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  retention_ms: int = RETENTION_MS) -> DataFrame:
    """Records of the transaction log inside the retention window ending at ``as_of``."""
    end = _micros(as_of)
    start = end - retention_ms * 1000
    ts = F.col("timestamp")
    return _log(spark, data_dir, TXN_LOG).filter(
        (ts >= F.timestamp_micros(F.lit(start))) & (ts <= F.timestamp_micros(F.lit(end))))


def latest_per_key(log: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Newest record per key by (timestamp, partition, offset), as compaction keeps it."""
    cols = ["value", "timestamp", "partition", "offset"] + (extra or [])
    newest = F.max_by(F.struct(*cols), F.struct(*RECORD_ORDER)).alias("_r")
    return log.groupBy("key").agg(newest).select("key", "_r.*")


def compacted_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded newest record per key of the balance log (tombstones and broken ones included)."""
    newest = latest_per_key(_log(spark, data_dir, BALANCE_LOG).drop("topic"))
    return codec.decode_balances(newest)


def latest_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current balance table from the compacted balance log; broken latest records quarantined."""
    decoded = compacted_balances(spark, data_dir)
    write_table(quarantine_rows(decoded.withColumnRenamed("value", "payload")),
                f"{out_dir or new_work_dir(spark, 'latest_balances')}/quarantine")
    good = decoded.filter(F.col("cause").isNull() & ~F.col("tombstone"))
    return good.select(F.col("key_text").alias("key"), *BALANCE_FIELDS)


def enforce_topic_policies(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Apply each topic's cleanup policy: time retention or latest-per-key compaction."""
    logs = None
    for name in (TXN_LOG, BALANCE_LOG, LEDGER_LOG):
        part = _log(spark, data_dir, name).select("topic", "partition", "offset", "key", "timestamp",
                                                  F.col("value").isNull().alias("tomb"))
        logs = part if logs is None else logs.unionByName(part)
    # One row per topic: the policy table is bounded by the number of topics.
    policies = F.broadcast(read_table(spark, data_dir, POLICIES).select("topic", "cleanup_policy", "retention_ms"))
    tagged = logs.join(policies, "topic", "left")
    cutoff = F.timestamp_micros(F.lit(_micros(as_of)) - F.col("retention_ms") * F.lit(1000))
    policy = F.coalesce("cleanup_policy", F.lit("none"))
    expired = (policy == "delete") & F.coalesce(F.col("timestamp") < cutoff, F.lit(False))
    kept = tagged.filter((policy != "compact") & ~expired).select("topic", "partition", "offset")
    compact = tagged.filter(F.col("cleanup_policy") == F.lit("compact"))
    newest = (compact.groupBy("topic", "key")
              .agg(F.max_by(F.struct("partition", "offset", "tomb"), F.struct(*RECORD_ORDER)).alias("_r"))
              .filter(~F.col("_r.tomb"))
              .select("topic", "_r.partition", "_r.offset"))
    return kept.unionByName(newest)


# ---------------------------------------------------------------- audits


def ledger_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable ledger records that carry a balance."""
    decoded = codec.decode_ledger(_log(spark, data_dir, LEDGER_LOG))
    return decoded.filter(F.col("cause").isNull() & F.col("current_balance").isNotNull())


def verify_ledger_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ledger records whose balance does not follow from the previous one."""
    rows = ledger_balances(spark, data_dir).select(
        "key", "timestamp", "partition", "offset", "account_id", "status", "transaction_type", "value",
        "current_balance", balance_to_cents("current_balance").alias("_cents"))
    scanned = exclusive_scan(rows, "key", RECORD_ORDER, {"_prev": ("last", "_cents")})
    checked = scanned.filter(F.col("_prev").isNotNull())
    expected = expected_balance(cents_to_balance("_prev"), F.col("status"), F.col("transaction_type"),
                                F.col("value"))
    out = checked.select("partition", "offset", "account_id", "status", expected.alias("expected"),
                         F.col("current_balance").alias("actual"))
    return out.filter(F.col("expected").isNull() | (F.col("expected") != F.col("actual")))


def reconcile_balance_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's latest balance in the balance topic against its latest ledger balance."""
    topic = (compacted_balances(spark, data_dir)
             .filter(F.col("cause").isNull() & ~F.col("tombstone"))
             .select("key", F.col("current_balance").alias("topic_balance"), F.lit(True).alias("_in_topic")))
    ledger = (ledger_balances(spark, data_dir).groupBy("key")
              .agg(F.max_by("current_balance", F.struct(*RECORD_ORDER)).alias("ledger_balance")))
    both = ledger.join(topic, "key", "full_outer")
    state = (F.when(F.col("ledger_balance").isNull(), F.lit("only_topic"))
             .when(F.col("_in_topic").isNull(), F.lit("only_ledger"))
             .when(F.col("topic_balance") == F.col("ledger_balance"), F.lit("match"))
             .otherwise(F.lit("mismatch")))
    return both.select(F.col("key").cast("string").alias("key"), "ledger_balance", "topic_balance",
                       state.alias("state"))


# ---------------------------------------------------------------- end to end


def settle_decoded(staged: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Settle staged transaction records in record order; record ids and time replace seq."""
    settled = settle_rows(staged.select("partition", "offset", "timestamp", "account_id", "transaction_id",
                                        "transaction_type", "value", "processed_timestamp", "record_ts"),
                          order_by=RECORD_ORDER, opening=opening)
    return settled.select(*RECORD_ORDER, *ledger_columns(settled, lead=("account_id",)))


def write_settlement_logs(ledger: DataFrame, work: str, batch_id: str) -> None:
    """Append ledger records and balance records, keyed by account, to their logs.

    Records follow the order in which their transactions were settled and keep the
    transaction's record time, so the newest balance record holds the final state.
    """
    order = [f"source_{c}" for c in RECORD_ORDER]
    keyed = (ledger.withColumn("key", codec.utf8("account_id"))
             .withColumnsRenamed({c: f"source_{c}" for c in RECORD_ORDER}))
    # both logs have the same keys and order, so one numbering serves both
    numbered = assign_offsets(keyed.select("key", codec.ledger_json().alias("_ledger"),
                                           codec.balance_json().alias("_balance"), *order), order)
    append_numbered(numbered.select("key", F.col("_ledger").alias("value"), *order, "partition", "offset"),
                    f"{work}/{TOPIC_LEDGER}", batch_id, TOPIC_LEDGER, F.col("source_timestamp"))
    append_numbered(numbered.select("key", F.col("_balance").alias("value"), *order, "partition", "offset"),
                    f"{work}/{TOPIC_BALANCES}", batch_id, TOPIC_BALANCES, F.col("source_timestamp"))


def settle_topic(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decode, quarantine, stage by account, settle and write ledger and balance logs.

    The ledger is written once as a table; both keyed logs are encoded from
    that table, so the fold runs once.
    """
    work = work_dir or new_work_dir(spark, "settle_topic")
    decoded = decoded_transactions(spark, data_dir)
    write_table(quarantine_rows(decoded), f"{work}/quarantine")
    kept = decoded.filter(F.col("cause").isNull()).select(
        F.col("account_id").alias("key_text"), "partition", "offset", "timestamp",
        *[c for c in DECODED_COLUMNS if c not in ("partition", "offset")])
    staged_path = f"{work}/{TOPIC_BY_ACCOUNT}"
    write_table(kept.withColumn("staged_partition", partition_for(codec.utf8("account_id")))
                .hint("rebalance", "staged_partition"), staged_path, partition_by=["staged_partition"])
    staged = spark.read.parquet(staged_path)
    ledger = settle_decoded(staged)
    write_table(ledger, f"{work}/ledger")
    written = spark.read.parquet(f"{work}/ledger")
    write_settlement_logs(written, work, "0")
    return written.drop("timestamp")


def _written_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settled ledger as a table with record keys; writing a log reads its input twice."""
    return settle_batch(spark, data_dir).withColumn("key", codec.utf8("account_id"))


def write_ledger(spark: SparkSession, data_dir: str, log_root: str | None = None,
                 batch_id: str | None = None) -> DataFrame:
    """Append one ledger record per settled row to the ledger log, keyed by account."""
    records = _written_ledger(spark, data_dir).select("seq", "key", codec.ledger_json().alias("value"))
    written = write_log(records, log_root or new_work_dir(spark, TOPIC_LEDGER), batch_id or uuid.uuid4().hex,
                        TOPIC_LEDGER, order=["seq"])
    return written.select("seq", "key", "value")


def write_balances(spark: SparkSession, data_dir: str, log_root: str | None = None,
                   batch_id: str | None = None) -> DataFrame:
    """Append one balance record per settled row, in seq order within each account."""
    records = _written_ledger(spark, data_dir).select("seq", "key", codec.balance_json().alias("value"))
    written = write_log(records, log_root or new_work_dir(spark, TOPIC_BALANCES), batch_id or uuid.uuid4().hex,
                        TOPIC_BALANCES, order=["seq"])
    return written.select("seq", "key", "value")


def decision_records(updates: DataFrame) -> DataFrame:
    """Keyed JSON of the transaction half of coalesced updates."""
    return updates.select("account_id", "flush_day", codec.utf8("account_id").alias("key"),
                          codec.transaction_json().alias("value"))


def write_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coalesced decisions (latest per account and day) written through a per-batch sink."""
    records = decision_records(coalesced_updates(spark, data_dir))
    root = out_dir or new_work_dir(spark, "decisions_log")
    write_batch(records, root, 0)
    return spark.read.parquet(f"{root}/batch=0")


def write_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Per-batch sink: a batch replaces its own folder, so a retried batch adds nothing."""
    batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def stamp_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settlement clock of each transaction record: its record time in epoch ms (floored)."""
    return _log(spark, data_dir, TXN_LOG).select("partition", "offset",
                                                 epoch_millis("timestamp").alias("record_ts"))
