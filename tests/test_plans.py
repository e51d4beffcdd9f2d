"""Physical plan shape of settlement: one exchange, filters at the scan."""

import os

from pyspark.sql import functions as F

from kontor.operators.settle import settle
from kontor.plans import settlement as S


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_settlement_shuffles_once(spark, data_dir):
    txns = spark.read.parquet(os.path.join(data_dir, "sf0.01", "account_txns.parquet"))
    ledger, _ = settle(txns)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ledger)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(account_id") == 1
    assert plan.count("Exchange") == 1
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan


def test_opening_balances_join_the_same_exchange(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    txns = spark.read.parquet(os.path.join(d, "account_txns.parquet"))
    opening = spark.read.parquet(os.path.join(d, "opening_balances.parquet"))
    ledger, _ = settle(txns, opening=opening)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ledger)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_account_filter_reaches_the_scan(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    txns = spark.read.parquet(os.path.join(d, "account_txns.parquet"))
    ledger, _ = settle(txns.filter(F.col("account_id").isin("ACC_X")))
    plan = _plan(ledger)
    assert "PushedFilters: [IsNotNull(account_id), In(account_id, [ACC_X])" in plan or \
           "PushedFilters: [In(account_id, [ACC_X])" in plan or "EqualTo(account_id,ACC_X)" in plan, plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    plan = _plan(S.status_counts(spark, d))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "reason" not in scan and "status" not in scan.split("ReadSchema")[1]
    assert "transaction_id" not in plan


def test_merging_balances_settles_once(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    opening = spark.read.parquet(f"{d}/opening_balances.parquet")
    ledger, _ = settle(spark.read.parquet(f"{d}/account_txns.parquet"), opening=opening)
    assert "MapInArrow" not in _plan(S.merged_balances(opening, ledger))


def test_long_event_ids_stay_whole(spark):
    events = spark.createDataFrame([(12345678901, 1, "signup", 1.0), (12345678902, 1, "signup", 1.0), (7, 1, "click", 1.0)],
                                   "event_id long, user_id long, event_type string, value double").withColumn(
        "ts", F.lit("2026-01-05 00:00:00").cast("timestamp_ntz"))
    ids = [r[0] for r in S.events_as_transactions(events).select("transaction_id").collect()]
    assert ids == ["TXN_12345678901", "TXN_12345678902", "TXN_0000000007"]


def test_results_ignore_partitioning(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    txns = spark.read.parquet(os.path.join(d, "account_txns.parquet"))
    opening = spark.read.parquet(os.path.join(d, "opening_balances.parquet"))
    base, _ = settle(txns, opening=opening, num_partitions=1)
    for parts in (3, 17):
        other, _ = settle(txns.repartition(5), opening=opening, num_partitions=parts)
        assert other.exceptAll(base).count() == 0 and base.exceptAll(other).count() == 0
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small_batches, _ = settle(txns, opening=opening, num_partitions=2)
        assert small_batches.exceptAll(base).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_decode_parses_each_payload_once(spark, data_dir):
    from kontor.plans import topics

    d = os.path.join(data_dir, "sf0.01")
    kept = topics.decoded_transactions(spark, d).filter(F.col("cause").isNull()).select(*topics.DECODED_COLUMNS)
    assert _plan(kept).count("from_json") == 1
