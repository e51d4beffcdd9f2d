"""Streaming jobs over the raw keyed logs.

* :func:`ingest_transactions` decodes the transaction topic continuously
  into a typed table and a quarantine table;
* :func:`settle_topic` settles the transaction topic end to end and writes
  the ledger table plus ledger and balance records per micro-batch;
* :func:`publish_latest` settles it too, but publishes only each account's
  latest decision and balance of a day, once the day is over;
* :func:`compact_balances` maintains the compacted current-balance table
  from the balance topic.

The streams come from files or from a topic (:func:`kontor.sources.logs.read_kafka_stream`).
Each micro-batch is written into folders named after the batch id, so a
retried batch replaces its own output, and all jobs resume from their
checkpoint after a stop. With ``every`` they run until stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kontor.schemas import TOPIC_BALANCES, TOPIC_LEDGER
from kontor.sources import codec
from kontor.sources.logs import write_kafka
from kontor.streaming.counts import LATEST_RESULTS, keep_report, read_shares, read_totals, write_share
from kontor.streaming.settle import decisions, run_stream, settle_stream, write_micro_batch

RECORD_ORDER = ["timestamp", "partition", "offset"]
DECODED = ["partition", "offset", "account_id", "transaction_id", "transaction_type", "value", "status",
           "reason", "processed_timestamp", "record_ts"]


def _quarantine(df: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return df.filter(F.col("cause").isNotNull()).select("partition", "offset", "cause", text.alias("payload"))


def ingest_transactions(stream: DataFrame, checkpoint: str, table_root: str, quarantine_root: str,
                        every: str | None = None) -> StreamingQuery:
    """Decode a transaction topic stream into typed rows and quarantined records."""
    decoded = codec.decode_transactions(stream)
    outputs = {
        "typed": lambda b: b.filter(F.col("cause").isNull()).select(*DECODED),
        "quarantine": _quarantine,
    }
    roots = {"typed": table_root, "quarantine": quarantine_root}
    return run_stream(decoded, checkpoint, lambda b, i: write_micro_batch(b, i, outputs, roots), every)


def settle_topic(stream: DataFrame, checkpoint: str, roots: dict[str, str], opening: DataFrame | None = None,
                 every: str | None = None, servers: str | None = None,
                 watch: Sequence[Callable[[DataFrame, int], None]] = ()) -> StreamingQuery:
    """Settle a transaction topic stream; ``roots`` names the folders of
    'ledger', 'quarantine', 'ledger_log' and 'balance_log'.

    Functions in ``watch`` see each settled micro-batch after its outputs are written.

    Accounts start from ``opening``, a stream of stored balances, if given. The
    records of both logs keep the time and position of their transaction, so the
    newest balance record of an account holds its state. With ``servers`` they are
    also sent to the ledger and balance topics of that Kafka cluster.
    """
    decoded = codec.decode_transactions(stream)
    settled = settle_stream(decoded, order_by=RECORD_ORDER, carry=["payload"], opening=opening)

    def ledger(b: DataFrame) -> DataFrame:
        return decisions(b, lead=("partition", "offset", "account_id"))

    def records(b: DataFrame, encode) -> DataFrame:
        return decisions(b, lead=(*RECORD_ORDER, "account_id")).select(
            codec.utf8("account_id").alias("key"), encode().alias("value"), *RECORD_ORDER)

    outputs = {
        "ledger": ledger,
        "quarantine": _quarantine,
        "ledger_log": lambda b: records(b, codec.ledger_json),
        "balance_log": lambda b: records(b, codec.balance_json),
    }

    def write(batch: DataFrame, batch_id: int) -> None:
        write_micro_batch(batch, batch_id, outputs, roots, watch)
        if servers:
            for name, topic in (("ledger_log", TOPIC_LEDGER), ("balance_log", TOPIC_BALANCES)):
                written = batch.sparkSession.read.parquet(f"{roots[name]}/batch={batch_id}")
                # one account's records reach its topic partition in the order of settlement
                write_kafka(written.repartition("key").sortWithinPartitions("key", *RECORD_ORDER), servers, topic)

    return run_stream(settled, checkpoint, write, every)


def _newest_day(spark: SparkSession, work: str, upto: int):
    """The newest day that holds a decision, as of a micro-batch; None before the first."""
    if upto < 0:
        return None
    return read_shares(spark, f"{work}/results/shares", lambda shares: shares.agg(F.max("flush_day")), upto).first()[0]


def _publish(results: DataFrame, path: str) -> None:
    """Write results as a table and as keyed records: decisions without balances, and balances."""
    results.write.mode("overwrite").parquet(f"{path}/results")
    written = results.sparkSession.read.parquet(f"{path}/results")
    for name, encode in (("decisions", codec.transaction_json), ("balances", codec.balance_json)):
        (written.select(codec.utf8("account_id").alias("key"), encode().alias("value"), *RECORD_ORDER)
         .write.mode("overwrite").parquet(f"{path}/{name}"))


def publish_latest(stream: DataFrame, checkpoint: str, work: str, every: str | None = None) -> StreamingQuery:
    """Settle a transaction topic stream and publish one result per account and UTC day.

    A day is flushed below ``{work}/published`` with the first micro-batch that holds a
    decision of a later day, whatever the micro-batches; :func:`publish_rest` flushes what
    is open when the stream ends. Should records of a flushed day still come, their
    accounts' results of that day are published again. A retried micro-batch replaces what
    it published. Undecodable records go to ``{work}/quarantine``.
    """
    settled = settle_stream(codec.decode_transactions(stream), order_by=RECORD_ORDER, carry=["payload"])

    def flush(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _newest_day(spark, work, batch_id - 1)
        keep_report(LATEST_RESULTS, decisions(batch, lead=(*RECORD_ORDER, "account_id")), batch_id, f"{work}/results")
        now, day = _newest_day(spark, work, batch_id), F.col("flush_day")
        if now is None:
            return
        late = read_totals(spark, f"{work}/results", batch_id).filter(day < F.lit(before))
        over = read_shares(spark, f"{work}/results/shares", lambda shares: LATEST_RESULTS.merge(
            shares.filter((day < F.lit(now)) & (F.lit(before).isNull() | (day >= F.lit(before))))), batch_id)
        _publish(over.unionByName(late), f"{work}/published/batch={batch_id:012d}")

    return run_stream(settled, checkpoint, lambda b, i: write_micro_batch(
        b, i, {"quarantine": _quarantine}, {"quarantine": f"{work}/quarantine"}, [flush]), every)


def publish_rest(spark: SparkSession, work: str) -> None:
    """Publish the results of the day that was still open when the stream ended."""
    newest = F.col("flush_day") == F.lit(_newest_day(spark, work, 1 << 39))
    _publish(read_shares(spark, f"{work}/results/shares", lambda shares: LATEST_RESULTS.merge(shares.filter(newest))),
             f"{work}/published/end")


def _newest_per_key(records: DataFrame) -> DataFrame:
    cols = [c for c in records.columns if c != "key"]
    return (records.groupBy("key").agg(F.max_by(F.struct(*cols), F.struct(*RECORD_ORDER)).alias("_r"))
            .select("key", "_r.*"))


def upsert_balances(batch: DataFrame, batch_id: int, table_root: str, quarantine_root: str) -> None:
    """Write what one micro-batch of balance records changes in the compacted table.

    The batch's newest record per key is decoded. A tombstone or an
    undecodable newest record removes the key (the latter also goes to
    quarantine); otherwise the record replaces the key's row. Rows keep their
    record position, so an older record arriving later never wins.
    """
    newest = codec.decode_balances(_newest_per_key(batch.select("key", "value", *RECORD_ORDER)))
    newest.filter(F.col("cause").isNotNull()).select(
        "partition", "offset", "cause", F.make_valid_utf8(F.col("value").cast("string")).alias("payload")
    ).write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/batch={batch_id}")
    changes = newest.select(
        "key", "key_text", "account_id", "current_balance", "last_update_timestamp",
        "last_transaction_update_id", *RECORD_ORDER,
        (F.col("tombstone") | F.col("cause").isNotNull()).alias("deleted"))
    write_share(changes, batch_id, table_root, _newest_per_key)


def compact_balances(stream: DataFrame, checkpoint: str, table_root: str, quarantine_root: str,
                     every: str | None = None) -> StreamingQuery:
    """Maintain the compacted balance table from a balance topic stream."""
    return run_stream(stream, checkpoint, lambda b, i: upsert_balances(b, i, table_root, quarantine_root), every)


def current_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The compacted balance table as of the last micro-batch."""
    return read_shares(spark, table_root, _newest_per_key).filter(~F.col("deleted")).select(
        F.col("key_text").alias("key"), "account_id", "current_balance", "last_update_timestamp",
        "last_transaction_update_id")
