"""Settlement jobs and reports over the account transaction table.

Every job takes the session and the folder holding the input tables, plus
its own parameters, and returns a DataFrame. Jobs that produce a table
(ledger, balance history, balance table) also write it below the session's
shared checkpoint folder and return what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kontor.functions.ids import ulid
from kontor.functions.money import round_half_down_cents, round_half_up_cents
from kontor.functions.rules import outcome, status_for
from kontor.functions.times import utc_day, utc_hour_start
from kontor.operators.scan import exclusive_scan
from kontor.operators.settle import (
    invalid_cause,
    ledger_columns,
    outcome_name,
    settle,
    settle_rows,
    settle_with_internals,
    split_valid,
)
from kontor.schemas import (
    BALANCE_FIELDS,
    COMPLETED,
    CREDIT,
    DEBIT,
    FAILED,
    LEDGER_COLUMNS,
    OUTCOME_INSUFFICIENT,
    OUTCOME_STALE,
    PENDING,
    REJECTED,
    STATE_FIELDS,
    SUM_TYPE,
    TRANSACTION_TYPES,
    VALUE_TYPE,
)
from kontor.session import checkpoint_root, new_work_dir
from kontor.sources.parts import BalanceTable
from kontor.sources.tables import (
    commit_version,
    committed_versions,
    is_committed,
    list_names,
    read_latest_version,
    read_table,
    write_table,
)

TXNS = "account_txns"
OPENING = "opening_balances"


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TXNS)


def _opening(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OPENING)


def _ledger(spark: SparkSession, data_dir: str, with_ids: bool = True) -> DataFrame:
    """The settled transactions; reports that name no transaction leave their ids in the table."""
    ledger, _ = settle(_txns(spark, data_dir), carry=["transaction_id"] if with_ids else [])
    return ledger


def _latest(txns: DataFrame, with_ids: bool = True) -> DataFrame:
    """The latest settled row of every account, and some earlier ones."""
    return settle(txns, carry=["transaction_id"] if with_ids else [], latest_per=["account_id"])[0]


def final_states(ledger: DataFrame, cols: Sequence[str] = STATE_FIELDS) -> DataFrame:
    """State after each account's highest-seq row (partial aggregation, no window)."""
    last = F.max_by(F.struct(*cols), "seq").alias("_last")
    return ledger.groupBy("account_id").agg(last).select("account_id", "_last.*")


def latest_rows(ledger: DataFrame, by: Sequence[str]) -> DataFrame:
    """Whole ledger row with the highest seq per group ``by``."""
    others = [c for c in ledger.columns if c not in by]
    return (ledger.groupBy(*by).agg(F.max_by(F.struct(*others), "seq").alias("_last"))
            .select(*by, "_last.*"))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- settlement


def settle_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle all transactions in arrival order; writes the ledger and the quarantine."""
    ledger, quarantine = settle(_txns(spark, data_dir))
    out = out_dir or new_work_dir(spark, "settle_batch")
    write_table(quarantine, f"{out}/quarantine")
    return _write_and_read(ledger, f"{out}/ledger")


def settle_from_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle transactions with each account starting from its stored balance row."""
    ledger, quarantine = settle(_txns(spark, data_dir), opening=_opening(spark, data_dir))
    out = out_dir or new_work_dir(spark, "settle_from_balances")
    write_table(quarantine, f"{out}/quarantine")
    return _write_and_read(ledger, f"{out}/ledger")


def merged_balances(opening: DataFrame, ledger: DataFrame) -> DataFrame:
    """The whole balance table after a settled batch: settled accounts take their final
    state, untouched stored rows are kept exactly."""
    checkpoint_root(ledger.sparkSession)
    final = final_states(ledger).checkpoint()  # one row per account, read twice below
    kept = opening.select(*BALANCE_FIELDS).join(final.select("account_id"), "account_id", "left_anti")
    return final.unionByName(kept)


def _stored_balances(spark: SparkSession, data_dir: str, root: str) -> BalanceTable:
    """The balance table at ``root``, made from the stored balances if there is none yet."""
    table = BalanceTable(spark, root)
    if not table.versions():
        table.upsert(_opening(spark, data_dir), "0000-opening")
    return table


def merge_balances(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Settle a batch from the balance table and commit the states it changed as one new version.

    Only the buckets of accounts in the batch are read and written. Untouched accounts keep
    their row exactly.
    """
    table, txns = _stored_balances(spark, data_dir, table_root or new_work_dir(spark, "balances")), _txns(spark, data_dir)
    ledger, _ = settle(txns, opening=table.near(txns))
    table.upsert(final_states(ledger), f"{len(table.versions()):06d}")
    return table.read()


def settle_daily_chain(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       max_days: int | None = None) -> DataFrame:
    """Settle one UTC day at a time, each day starting from the previous day's balances.

    The transactions are first staged once, partitioned by UTC day, so each
    day's job reads only its own folder instead of scanning the whole table
    again. The folders also name the days, and their size tells whether a day
    can hold a large account at all. Each day writes its ledger (idempotently,
    replacing that day's folder) and then commits a new version of the
    balance table named after the day. A restart reuses the staged copy,
    finds the last committed day and resumes with the next one, so no day is
    applied twice. Every committed version is read back from storage, which
    also keeps the lineage of the chain short. ``max_days`` stops the run
    after that many newly committed days.
    """
    root = work_dir or new_work_dir(spark, "daily_chain")
    balances_root, ledger_root, staged_root = f"{root}/balances", f"{root}/ledger", f"{root}/by_day"
    if not is_committed(spark, staged_root):
        by_day = _txns(spark, data_dir).withColumn("day", utc_day("record_ts"))
        # few files per day, and several tasks for a large one
        write_table(by_day.hint("rebalance", "day"), staged_root, partition_by=["day"], replace=True)
    columns = spark.read.parquet(staged_root).drop("day").schema
    days = [dt.date.fromisoformat(n.removeprefix("day=")) for n in list_names(spark, staged_root) if n.startswith("day=")]
    done = {v.removeprefix("v=") for v in committed_versions(spark, balances_root)}
    current = read_latest_version(spark, balances_root)
    if current is None:
        current = _opening(spark, data_dir).select(*BALANCE_FIELDS)
    applied = 0
    for day in days:
        tag = day.isoformat()
        if tag in done:
            continue
        if max_days is not None and applied >= max_days:
            break
        applied += 1
        rows = spark.read.schema(columns).parquet(f"{staged_root}/day={tag}")
        ledger, quarantine = settle(rows, opening=current)
        write_table(ledger, f"{ledger_root}/day={tag}", replace=True)
        write_table(quarantine, f"{root}/quarantine/day={tag}", replace=True)
        day_ledger = spark.read.parquet(f"{ledger_root}/day={tag}")
        path = commit_version(merged_balances(current, day_ledger), balances_root, tag)
        current = spark.read.parquet(path)
    return current


# ---------------------------------------------------------------- projections


def balance_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The balance half of every settled row, written as a table."""
    hist = _ledger(spark, data_dir).select("account_id", "seq", *STATE_FIELDS)
    return _write_and_read(hist, f"{out_dir or new_work_dir(spark, 'balance_history')}/balance_history")


def transaction_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The transaction half of every settled row, written as a table."""
    dec = _ledger(spark, data_dir).select(*LEDGER_COLUMNS[:8])
    return _write_and_read(dec, f"{out_dir or new_work_dir(spark, 'decisions')}/decisions")


def filter_by_status(spark: SparkSession, data_dir: str, status: str = REJECTED) -> DataFrame:
    """Settled rows of one status; the filter runs after settlement."""
    return _ledger(spark, data_dir).filter(F.col("status") == F.lit(status))


def pending_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New pending transactions stamped with the processing clock (the record time)."""
    t = _txns(spark, data_dir)
    ttype = F.col("transaction_type")
    return t.select("seq", "account_id", "transaction_id",
                    F.when(ttype.isin(*TRANSACTION_TYPES), ttype).alias("transaction_type"),
                    "value", F.lit(PENDING).alias("status"), F.lit(PENDING).alias("reason"),
                    F.col("record_ts").alias("processed_timestamp"))


def round_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts rounded to cents with halves toward zero."""
    return _txns(spark, data_dir).select("seq", "value", round_half_down_cents("value").alias("rounded"))


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts rounded to cents with halves away from zero."""
    return _txns(spark, data_dir).select("seq", "value", round_half_up_cents("value").alias("rounded"))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A time-sortable id per transaction from (time + position in account) and the account hash."""
    t = _txns(spark, data_dir).select("seq", "account_id", "processed_timestamp")
    ok = F.col("account_id").isNotNull() & F.col("processed_timestamp").isNotNull()
    numbered = exclusive_scan(t.filter(ok), "account_id", ["seq"], {"n": ("count", None)})
    ids = numbered.select("seq", ulid(F.col("processed_timestamp") + F.col("n"), F.col("account_id")).alias("ulid"))
    rest = t.filter(~ok).select("seq", F.lit(None).cast("string").alias("ulid"))
    return ids.unionByName(rest)


# ---------------------------------------------------------------- balances


def current_balances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per settled account with its final state, written as the balance table."""
    table = final_states(_latest(_txns(spark, data_dir), with_ids=False))
    return _write_and_read(table, f"{out_dir or new_work_dir(spark, 'current_balances')}/balances")


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's last decision (which may be a rejection) and its final state."""
    return latest_rows(_latest(_txns(spark, data_dir)), ["account_id"]).select(*LEDGER_COLUMNS)


def coalesced_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest settled row per account and UTC day of arrival (one flush per day)."""
    ledger, _ = settle(_txns(spark, data_dir).withColumn("flush_day", utc_day("record_ts")),
                       carry=["transaction_id", "flush_day"], latest_per=["account_id", "flush_day"])
    ledger = ledger.withColumn("flush_day", utc_day("processed_timestamp"))
    return latest_rows(ledger, ["account_id", "flush_day"]).select("flush_day", *LEDGER_COLUMNS)


def balance_as_of(spark: SparkSession, data_dir: str, as_of: int = 1769904000000) -> DataFrame:
    """Every account's state after its last row that arrived at or before ``as_of`` (ms)."""
    ledger = _ledger(spark, data_dir, with_ids=False).filter(F.col("processed_timestamp") <= F.lit(as_of))
    return (final_states(ledger, list(STATE_FIELDS) + ["seq"])
            .withColumnRenamed("seq", "as_of_seq"))


def _busiest_and_quietest(txns: DataFrame) -> tuple[str | None, str | None]:
    counts = txns.filter(F.col("account_id").isNotNull()).groupBy("account_id").count()
    busiest = counts.orderBy(F.desc("count"), "account_id").first()
    quietest = counts.orderBy("count", "account_id").first()
    return (busiest.account_id if busiest else None, quietest.account_id if quietest else None)


def balance_lookup(spark: SparkSession, data_dir: str, accounts: Sequence[str | None] | None = None,
                   table_root: str | None = None) -> DataFrame:
    """Current state of the listed accounts.

    With ``table_root``, the balance table of :func:`merge_balances`, the states are read
    from there and nothing is settled. Otherwise only the listed accounts are settled:
    accounts are independent, so the account filter runs before settlement and reaches the
    parquet scan. Default list: the busiest account, the quietest, an unknown id and a null.
    """
    txns = _txns(spark, data_dir)
    if accounts is None:
        busiest, quietest = _busiest_and_quietest(txns)
        accounts = [busiest, quietest, "ACC_UNKNOWN", None]
    if table_root:
        return BalanceTable(spark, table_root).lookup(accounts)
    wanted = sorted({a for a in accounts if a is not None})
    return final_states(_latest(txns.filter(F.col("account_id").isin(wanted)), with_ids=False))


def account_statement(spark: SparkSession, data_dir: str, account: str | None = None) -> DataFrame:
    """One account's settled rows in arrival order with a line number (default: busiest account)."""
    txns = _txns(spark, data_dir)
    if account is None:
        account, _ = _busiest_and_quietest(txns)
    ledger, _ = settle(txns.filter(F.col("account_id") == F.lit(account)))
    numbered = exclusive_scan(ledger, "account_id", ["seq"], {"line": ("count", None)})
    return numbered.select((F.col("line") + 1).alias("line"), *LEDGER_COLUMNS)


def transaction_status_lookup(spark: SparkSession, data_dir: str,
                              transaction_ids: Sequence[str] | None = None) -> DataFrame:
    """Every decision taken on the listed transaction ids, one row per copy.

    Only the accounts that hold a listed id are settled (a semi join on the
    account key before the fold); their other rows still shape the balances.
    Default list: the three smallest ids sent more than once and an unknown id.
    """
    txns = _txns(spark, data_dir)
    if transaction_ids is None:
        repeated = (txns.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").count()
                    .filter(F.col("count") > 1).orderBy("transaction_id").limit(3).collect())
        transaction_ids = [r.transaction_id for r in repeated] + ["TXN_UNKNOWN"]
    wanted = sorted(set(transaction_ids))
    holders = txns.filter(F.col("transaction_id").isin(wanted)).select("account_id").distinct()
    ledger, _ = settle(txns.join(holders, "account_id", "left_semi"))
    return ledger.filter(F.col("transaction_id").isin(wanted))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored accounts without any transaction in the batch (valid or not), unchanged."""
    active = _txns(spark, data_dir).select("account_id").distinct()
    return _opening(spark, data_dir).select(*BALANCE_FIELDS).join(active, "account_id", "left_anti")


def new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with valid transactions but no stored balance row, with their first decision.

    A new account's first transaction always meets the zero state, so its
    decision follows from that row alone and needs no fold.
    """
    valid, _ = split_valid(_txns(spark, data_dir))
    first = (valid.groupBy("account_id")
             .agg(F.min_by(F.struct("seq", "record_ts", "transaction_type", "value",
                                    "processed_timestamp"), "seq").alias("f"))
             .join(_opening(spark, data_dir).select("account_id"), "account_id", "left_anti"))
    zero = F.lit(0)
    code = outcome(zero, zero, F.col("f.transaction_type"), F.col("f.value"), F.col("f.processed_timestamp"))
    return first.select("account_id", F.col("f.seq").alias("first_seq"),
                        F.col("f.record_ts").alias("opened_ts"), status_for(code).alias("first_status"))


def negative_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ending below zero and the first row that took each below zero."""
    ledger = _ledger(spark, data_dir, with_ids=False)
    below = F.col("current_balance") < F.lit(0)
    per = ledger.groupBy("account_id").agg(
        F.max_by("current_balance", "seq").alias("current_balance"),
        F.min(F.when(below, F.col("seq"))).alias("first_negative_seq"))
    return per.filter(F.col("current_balance") < F.lit(0))


# ---------------------------------------------------------------- reports


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of settled rows per status."""
    return _ledger(spark, data_dir, with_ids=False).groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def _accepted(kind: str) -> Column:
    return (F.col("status") == F.lit(COMPLETED)) & (F.col("transaction_type") == F.lit(kind))


def accepted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: accepted credits and debits (count and exact sum), rejections and failures."""
    zero = F.lit(0).cast(SUM_TYPE)
    return _ledger(spark, data_dir, with_ids=False).groupBy("account_id").agg(
        F.count(F.when(_accepted(CREDIT), 1)).alias("accepted_credits"),
        F.coalesce(F.sum(F.when(_accepted(CREDIT), F.col("value"))).cast(SUM_TYPE), zero).alias("credit_amount"),
        F.count(F.when(_accepted(DEBIT), 1)).alias("accepted_debits"),
        F.coalesce(F.sum(F.when(_accepted(DEBIT), F.col("value"))).cast(SUM_TYPE), zero).alias("debit_amount"),
        F.count(F.when(F.col("status") == F.lit(REJECTED), 1)).alias("rejected"),
        F.count(F.when(F.col("status") == F.lit(FAILED), 1)).alias("failed"),
    )


def _net_amount() -> Column:
    signed = (F.when(_accepted(CREDIT), F.col("value"))
              .when(_accepted(DEBIT), -F.col("value")))
    return F.coalesce(F.sum(signed).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE))


def daily_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC day: counts by status, net accepted amount and closing balance."""
    ledger = _ledger(spark, data_dir, with_ids=False).withColumn("day", utc_day("processed_timestamp"))
    return ledger.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status") == F.lit(COMPLETED), 1)).alias("completed"),
        F.count(F.when(F.col("status") == F.lit(REJECTED), 1)).alias("rejected"),
        F.count(F.when(F.col("status") == F.lit(FAILED), 1)).alias("failed"),
        _net_amount().alias("net_amount"),
        F.max_by("current_balance", "seq").alias("closing_balance"),
    )


def outcome_counts_by_day(ledger: DataFrame) -> DataFrame:
    """Tumbling one-day windows of the ledger's arrival time, counted per status."""
    return (ledger.groupBy(utc_day("processed_timestamp").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n")))


def daily_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled rows per UTC day and status."""
    return outcome_counts_by_day(_ledger(spark, data_dir, with_ids=False))


def net_flow_by_hour(ledger: DataFrame) -> DataFrame:
    """Accepted credits, debits and net per UTC hour of arrival."""
    done = ledger.filter(F.col("status") == F.lit(COMPLETED))
    zero = F.lit(0).cast(SUM_TYPE)
    credits = F.coalesce(F.sum(F.when(F.col("transaction_type") == F.lit(CREDIT), F.col("value"))).cast(SUM_TYPE), zero)
    debits = F.coalesce(F.sum(F.when(F.col("transaction_type") == F.lit(DEBIT), F.col("value"))).cast(SUM_TYPE), zero)
    return (done.groupBy(utc_hour_start("processed_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), credits.alias("credits"), debits.alias("debits"))
            .withColumn("net", (F.col("credits") - F.col("debits")).cast(SUM_TYPE)))


def hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money flow per UTC hour across all accounts."""
    return net_flow_by_hour(_ledger(spark, data_dir, with_ids=False))


def stale_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rejected as stale, with the account's mark and how far behind it they fell."""
    s = settle_with_internals(_txns(spark, data_dir)).filter(F.col("outcome") == OUTCOME_STALE)
    return s.select("account_id", "seq", "transaction_id", "input_timestamp",
                    F.col("last_transaction_update_id").alias("mark"),
                    (F.col("last_transaction_update_id") - F.col("input_timestamp")).alias("lateness_ms"))


def overdraft_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debits rejected for insufficient funds, with the balance they met and the shortfall."""
    s = settle_with_internals(_txns(spark, data_dir)).filter(F.col("outcome") == OUTCOME_INSUFFICIENT)
    return s.select("account_id", "seq", "transaction_id", "value",
                    F.col("current_balance").alias("balance_before"),
                    (F.col("value") - F.col("current_balance")).cast(SUM_TYPE).alias("shortfall"))


def unmatched_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed rows counted by their raw type text."""
    return (_ledger(spark, data_dir, with_ids=False).filter(F.col("status") == F.lit(FAILED))
            .groupBy("transaction_type").agg(F.count(F.lit(1)).alias("n")))


def overdraft_leaders(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` accounts with most insufficient-funds rejections, ranked."""
    s = settle_with_internals(_txns(spark, data_dir)).filter(F.col("outcome") == OUTCOME_INSUFFICIENT)
    counts = s.groupBy("account_id").agg(F.count(F.lit(1)).alias("rejections"))
    leaders = counts.orderBy(F.desc("rejections"), "account_id").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("rejections"), "account_id")).cast("int")
    return leaders.select(rank.alias("rank"), "account_id", "rejections")


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows that arrived after a row of the same account with a later producer time."""
    valid, _ = split_valid(_txns(spark, data_dir))
    scanned = exclusive_scan(valid.select("account_id", "seq", "processed_timestamp"), "account_id",
                             ["seq"], {"prior_max": ("max", "processed_timestamp")})
    late = scanned.filter(F.col("processed_timestamp") < F.col("prior_max"))
    return late.select("account_id", "seq", "processed_timestamp", "prior_max",
                       (F.col("prior_max") - F.col("processed_timestamp")).alias("gap_ms"))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(account, transaction id) pairs sent more than once, and whether the copies agree."""
    t = _txns(spark, data_dir).filter(F.col("account_id").isNotNull() & F.col("transaction_id").isNotNull())
    body = F.struct("transaction_type", "value", "processed_timestamp")
    grouped = t.groupBy("account_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min(body).alias("_lo"), F.max(body).alias("_hi"))
    return (grouped.filter(F.col("copies") > 1)
            .select("account_id", "transaction_id", "copies", "first_seq", "last_seq",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def suspicious_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts settlement accepts but a bank would question: negative, zero or sub-cent."""
    v = F.col("value")
    kind = (F.when(v < 0, F.lit("negative")).when(v == 0, F.lit("zero"))
            .when(v != F.round(v, 2), F.lit("sub_cent")))
    t = _txns(spark, data_dir).filter(v.isNotNull()).select("seq", "account_id", "value", kind.alias("kind"))
    return t.filter(F.col("kind").isNotNull())


def audit_tap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Settle and write the ledger while counting rows at each stage as job metrics.

    The counts are Spark observations (``DataFrame.observe``) collected by the
    same job that writes the ledger, so the tap costs no extra pass and does
    not change the ledger.
    """
    received = Observation("received")
    decided = Observation("decided")
    marked = (_txns(spark, data_dir).withColumn("cause", invalid_cause())
              .observe(received, F.count(F.lit(1)).alias("received"),
                       F.count("cause").alias("quarantined")))
    valid = marked.filter(F.col("cause").isNull()).drop("cause")
    settled = settle_rows(valid.select("seq", "account_id", "transaction_id", "transaction_type", "value",
                                       "processed_timestamp", "record_ts"))
    ledger = settled.select(*ledger_columns(settled)).observe(
        decided,
        F.count(F.when(F.col("status") == F.lit(COMPLETED), 1)).alias("completed"),
        F.count(F.when(F.col("status") == F.lit(REJECTED), 1)).alias("rejected"),
        F.count(F.when(F.col("status") == F.lit(FAILED), 1)).alias("failed"),
        F.count(F.lit(1)).alias("balance_updates"))
    out = out_dir or new_work_dir(spark, "audit_tap")
    write_table(ledger, f"{out}/ledger")
    metrics = {**received.get, **decided.get}
    stages = ["received", "quarantined", "completed", "rejected", "failed", "balance_updates"]
    return spark.createDataFrame([(s, int(metrics[s])) for s in stages], "stage string, n bigint")


# ---------------------------------------------------------------- shared events table


def events_as_transactions(events: DataFrame) -> DataFrame:
    """Map the shared events table to transactions in whole cents.

    account ``ACC_<user_id>``, id ``TXN_<event_id padded to 10>``, signup and
    click are credits, purchase and view debits, anything else untyped; every
    17th event is back-dated by two days so that stale rows occur.
    """
    ms = F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    etype = F.col("event_type")
    cents = F.round(F.col("value") * F.lit(100)).cast("long")
    return events.select(
        F.concat(F.lit("ACC_"), F.col("user_id").cast("string")).alias("account_id"),
        F.when(F.col("event_id").isNotNull(), F.format_string("TXN_%010d", "event_id")).alias("transaction_id"),
        F.when(etype.isin("signup", "click"), F.lit(CREDIT))
         .when(etype.isin("purchase", "view"), F.lit(DEBIT)).alias("transaction_type"),
        cents.alias("cents"),
        (cents.cast("decimal(20,0)") / F.lit(100)).cast(VALUE_TYPE).alias("value"),
        (ms - F.when(F.col("event_id") % 17 == 0, F.lit(172800000)).otherwise(F.lit(0))).alias("processed_timestamp"),
        F.col("event_id").alias("seq"),
        ms.alias("record_ts"),
    )


def settle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the shared events table mapped to transactions; balances in cents."""
    mapped = events_as_transactions(read_table(spark, data_dir, "events"))
    valid, _ = split_valid(mapped)
    settled = settle_rows(valid, order_by=["seq", "record_ts", "transaction_type", "cents"])
    return settled.select("account_id", "seq", "transaction_id", "transaction_type", "cents", "record_ts",
                          outcome_name().alias("outcome"), F.col("_bal").alias("balance_cents"),
                          F.col("_mark").alias("mark"), F.col("_upd").alias("updated"))
