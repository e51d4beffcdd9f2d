"""Jobs that follow money: which income paid for which expense, and interest on balances."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.money import balance_to_cents, cents_to_balance
from kontor.operators.scan import exclusive_scan
from kontor.operators.settle import ledger_columns, settle_rows, split_valid, status_of
from kontor.plans.recovery import SETTLED_INPUT, _month, _month_ms
from kontor.plans.settlement import _opening, _txns
from kontor.schemas import BALANCE_FIELDS, CREDIT, STATE_FIELDS, VALUE_TYPE
from kontor.session import new_work_dir
from kontor.sources.tables import write_table

MONTHLY_RATE = "0.0025"


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the money that left each account with the money that came in, first in, first out.

    The cents that came in are numbered over the account's whole history, and so are
    those that went out; equal numbers belong together. Each incoming and each outgoing row
    covers a stretch of numbers. From every start of a stretch on, the newest incoming and
    the newest outgoing stretch so far share money, up to where the first of them ends. All
    of this are running sums and maxima, which Spark computes for parts of an account too.
    """
    valid, _ = split_valid(_txns(spark, data_dir).select(*SETTLED_INPUT))
    settled = settle_rows(valid).select("account_id", "seq", "_bal")
    moved = F.col("_bal") - F.coalesce("_before", F.lit(0))
    changes = exclusive_scan(settled, "account_id", ["seq"], {"_before": ("last", "_bal")}).select(
        "account_id", "seq", F.greatest(moved, F.lit(0)).alias("_in"), F.greatest(-moved, F.lit(0)).alias("_out"))
    numbered = exclusive_scan(changes.filter("_in + _out > 0"), "account_id", ["seq"],
                              {"_in_from": ("sum", "_in"), "_out_from": ("sum", "_out")})
    came, none = F.col("_in") > 0, F.lit(None).cast("long")
    stretches = numbered.select("account_id", F.when(came, F.col("_in_from")).otherwise(F.col("_out_from")).alias("_from"), *[
        F.when(which, value).otherwise(none).alias(name) for which, value, name in (
            (came, F.col("seq"), "in_seq"), (came, F.col("_in_from") + F.col("_in"), "in_end"),
            (~came, F.col("seq"), "out_seq"), (~came, F.col("_out_from") + F.col("_out"), "out_end"))])
    names = ["in_seq", "in_end", "out_seq", "out_end"]
    starts = stretches.groupBy("account_id", "_from").agg(*[F.max(c).alias(c) for c in names])
    newest = exclusive_scan(starts, "account_id", ["_from"], {f"_{c}": ("max", c) for c in names}).select(
        "account_id", "_from", *[F.coalesce(c, f"_{c}").alias(c) for c in names])
    shared = F.least("in_end", "out_end") - F.col("_from")
    return newest.filter(F.col("in_seq").isNotNull() & F.col("out_seq").isNotNull() & (shared > 0)).select(
        "account_id", "in_seq", "out_seq", cents_to_balance(shared).alias("amount"))


def interest_postings(spark: SparkSession, data_dir: str, monthly_rate: str = MONTHLY_RATE,
                      out_dir: str | None = None) -> DataFrame:
    """Post monthly interest on average balances as credits, which the later transactions meet.

    Month by month, all accounts are settled in order of arrival, their balances averaged
    over every millisecond of the month, and the interest settled as the first transaction
    of the next month. Each month reads its own rows and the balances that the month before
    left. Writes the ledger with the postings, the final balance table and the quarantine.
    """
    out = out_dir or new_work_dir(spark, "interest_postings")
    txns, read = _txns(spark, data_dir), spark.read.parquet
    valid, quarantine = split_valid(txns)
    write_table(quarantine, f"{out}/quarantine")
    rows = ["transaction_id", *SETTLED_INPUT]
    staged = read(write_table(valid.select(*rows, _month("record_ts").alias("month")).hint("rebalance", "month"),
                              f"{out}/by_month", partition_by=["month"]))
    span = txns.agg(F.min("record_ts").alias("first"), F.max("record_ts").alias("last"))
    months = [r.month for r in span.filter("first is not null").select(
        F.explode(F.sequence(_month("first"), _month("last"), F.expr("interval 1 month"))).alias("month")).collect()]
    stored = _opening(spark, data_dir).select("account_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in STATE_FIELDS])
    new = valid.select("account_id").distinct().join(stored, "account_id", "left_anti")
    zeros = [F.lit(0).cast(stored.schema[c].dataType).alias(c) for c in STATE_FIELDS]
    balances = read(write_table(stored.unionByName(new.select("account_id", *zeros)), f"{out}/opening"))
    top, bottom = Decimal(monthly_rate).as_integer_ratio()
    big = lambda c: c.cast("decimal(38,0)")
    results = []
    for month in months:
        first, end = spark.range(1).select(_month_ms(F.lit(month)), _month_ms(F.add_months(F.lit(month), 1))).first()
        settled = settle_rows(staged.filter(F.col("month") == F.lit(month)).select(*rows), order_by=["record_ts", "seq"],
                              opening=balances)
        ledger = read(write_table(settled.select(*ledger_columns(settled), "record_ts", "_bal"), f"{out}/months/{month}"))
        moves = exclusive_scan(ledger.select("account_id", "record_ts", "seq", "_bal", *STATE_FIELDS), "account_id",
                               ["record_ts", "seq"], {"_before": ("last", "_bal")})
        start = balances.select("account_id", balance_to_cents("current_balance").alias("_start"), F.struct(*STATE_FIELDS).alias("_then"))
        change = F.col("_bal") - F.coalesce("_before", "_start")
        sums = moves.join(start, "account_id").groupBy("account_id").agg(
            F.sum(big(big(change) * (F.lit(end) - F.col("record_ts")))).alias("_moved"),
            F.max_by(F.struct(*STATE_FIELDS), F.struct("record_ts", "seq")).alias("_now"))
        area = big(F.col("_start")) * (end - first) + F.coalesce("_moved", big(F.lit(0)))
        closed = start.join(sums, "account_id", "left").select("account_id", big(area).alias("_area"), F.coalesce("_now", "_then").alias("_end"))
        # whole cents, halves upward
        cents = F.expr(f"(2 * {top} * _area + {bottom * (end - first)}) div {2 * bottom * (end - first)}")
        due = read(write_table(closed.withColumn("_interest", F.when(F.col("_area") > 0, cents).otherwise(0)), f"{out}/interest/{month}"))
        states = due.select("account_id", "_end.*")
        postings = settle_rows(due.filter("_interest > 0").select(
            "account_id", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("transaction_id"),
            F.lit(CREDIT).alias("transaction_type"), cents_to_balance("_interest").cast(VALUE_TYPE).alias("value"),
            F.lit(end).alias("processed_timestamp"), F.lit(end).alias("record_ts")), order_by=["record_ts"], opening=states)
        posted = read(write_table(postings.select(*ledger_columns(postings)), f"{out}/ledger/postings/{month}"))
        write_table(ledger.drop("record_ts", "_bal"), f"{out}/ledger/transactions/{month}")
        balances = read(write_table(posted.select(*BALANCE_FIELDS).unionByName(
            states.join(posted, "account_id", "left_anti").select(*BALANCE_FIELDS)), f"{out}/balances/{month}"))
        results.append(due.join(posted.select("account_id", "status"), "account_id", "left").join(balances.select("account_id", "current_balance"), "account_id").select(
            "account_id", F.lit(month).alias("month"), (F.col("_area").cast("double") / (end - first) / 100).alias("average_balance"),
            cents_to_balance("_interest").alias("interest"), "status", "current_balance"))
    result = results[0] if results else spark.createDataFrame([], "account_id string, month date, average_balance double, "
                                                              "interest decimal(18,2), status string, current_balance decimal(18,2)")
    for more in results[1:]:
        result = result.union(more)
    return result
