"""Streaming settlement on hand-made rows: equal to batch across micro-batches and a restart."""

import os
import time
from dataclasses import replace

import pytest
from helpers import txn_frame
from oracle import assert_same
from pyspark.sql import functions as F
from test_rules import EDGE_CASES

from kontor.operators.settle import settle
from kontor.plans import settlement, settlement_sql, topics
from kontor.sources.logs import read_log
from kontor.streaming import counts, logs, replay
from kontor.streaming.settle import (
    BUCKETS,
    LEAST_TASKS,
    decisions,
    quarantined,
    read_batches,
    read_state,
    run_stream,
    settle_stream,
    write_micro_batch,
)


def _rows():
    rows = [(a, s * 100 + i, ty, v, t) for i, (a, s, ty, v, t, *_) in enumerate(EDGE_CASES)]
    # made-up rows that cannot be settled, for the quarantine
    rows += [(None, 9001, "CREDIT", "1.00", 5), ("ACC_Q", 9002, "DEBIT", None, 5)]
    return rows


def _land(df, folder, n, first=0, order="seq"):
    """Write ``df`` as ``n`` files, one per slice of ``order``, oldest first,
    numbered from ``first`` so later arrivals sort after earlier ones."""
    bounds = sorted(r[0] for r in df.select(order).collect())
    cuts = [bounds[(len(bounds) * k) // n] for k in range(1, n)]
    edges = [None] + cuts + [None]
    base = int(time.time())
    for i in range(n):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) < edges[i + 1])
        path = os.path.join(folder, f"s{first + i:03d}")
        df.filter(cond).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (base + first + i, base + first + i))


def _run(spark, landing, schema, work):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/s*")
    outputs = {"ledger": decisions, "quarantine": lambda b: quarantined(b, ["seq", "account_id"])}
    roots = {"ledger": f"{work}/ledger", "quarantine": f"{work}/quarantine"}
    run_stream(settle_stream(stream), f"{work}/checkpoint",
                  lambda b, i: write_micro_batch(b, i, outputs, roots))


def test_stream_with_restart_equals_batch(spark, scratch_dir):
    txns = txn_frame(spark, _rows())
    first = txns.filter(F.col("seq") < 1500)
    rest = txns.filter(F.col("seq") >= 1500)
    landing, work = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "work")
    os.makedirs(landing)
    _land(first, landing, 2)
    _run(spark, landing, txns.schema, work)
    _land(rest, landing, 2, first=2)  # the rest arrives while the job is stopped
    _run(spark, landing, txns.schema, work)
    streamed = read_batches(spark, f"{work}/ledger")
    ledger, quarantine = settle(txns)
    assert streamed.count() == ledger.count() == len(EDGE_CASES)
    assert streamed.exceptAll(ledger).count() == 0 and ledger.exceptAll(streamed).count() == 0
    q = read_batches(spark, f"{work}/quarantine")
    assert sorted(r.cause for r in q.collect()) == sorted(r.cause for r in quarantine.collect())
    state = {r.account_id: r for r in read_state(spark, f"{work}/checkpoint").collect()}
    finals = {r.account_id: r for r in ledger.groupBy("account_id").agg(
        F.max_by(F.struct("current_balance", "last_transaction_update_id"), "seq").alias("s")).select(
        "account_id", "s.*").collect()}
    assert set(state) == set(finals)
    for a, r in finals.items():
        assert (state[a].current_balance, state[a].last_transaction_update_id) == \
            (r.current_balance, r.last_transaction_update_id)


def test_replayed_micro_batch_writes_nothing_twice(spark, scratch_dir):
    batch = txn_frame(spark, [("ACC_R", 1, "CREDIT", "5.00", 10)])
    outputs = {"rows": lambda b: b}
    roots = {"rows": os.path.join(scratch_dir, "out")}
    write_micro_batch(batch, 7, outputs, roots)
    write_micro_batch(batch, 7, outputs, roots)  # the same batch id, as after a failure
    assert read_batches(spark, roots["rows"]).count() == 1


PAIRS = [
    (replay.settle_stream, settlement.settle_batch),
    (replay.read_stream_state, settlement.current_balances),
    (replay.status_counts_stream, settlement.status_counts),
    (replay.daily_outcome_counts_stream, settlement.daily_outcome_counts),
    (replay.hourly_net_flow_stream, settlement.hourly_net_flow),
    (replay.coalesced_updates_stream, settlement.coalesced_updates),
    (replay.ingest_transactions, topics.decode_transactions),
    (replay.settle_topic_stream, topics.settle_topic),
    (replay.latest_balances_stream, topics.latest_balances),
]


@pytest.mark.parametrize("streamed,batch", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, data_dir, streamed, batch):
    folder = os.path.join(data_dir, "odd")
    expected = batch(spark, folder)
    found = streamed(spark, folder).select(*expected.columns)
    assert found.exceptAll(expected).count() == 0
    assert expected.exceptAll(found).count() == 0


def test_streamed_ledger_matches_its_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert_same(replay.settle_stream(spark, folder), folder, settlement_sql.SETTLE_BATCH_SQL)


def test_totals_follow_every_batch_and_a_retry_changes_nothing(spark, scratch_dir):
    ledgers = [settle(txn_frame(spark, [(f"A{i}", 10 * k + i, "CREDIT", "5.00", 86_400_000 * (k // 2) + i) for i in range(3)]))[0]
               for k in range(5)]
    sorted_rows = lambda df, columns: sorted(map(tuple, df.select(*columns).collect()))
    for name, report in {"status": counts.STATUS_COUNTS, "day": counts.DAILY_OUTCOME_COUNTS,
                         "flow": counts.HOURLY_NET_FLOW, "latest": counts.COALESCED_UPDATES}.items():
        root, every = os.path.join(scratch_dir, name), None
        for batch_id in (0, 1, 1, 2, 3, 3, 4):
            counts.keep_report(report, ledgers[batch_id], batch_id, root, fan=2)
            every = ledgers[0]
            for ledger in ledgers[1:batch_id + 1]:
                every = every.unionByName(ledger)
            expected = report.add(every)
            assert sorted_rows(counts.read_report(spark, root, report), expected.columns) == sorted_rows(expected, expected.columns)
            touched = expected.join(report.add(ledgers[batch_id]).select(*report.keys), list(report.keys), "left_semi")
            assert sorted_rows(counts.read_totals(spark, root, batch_id), expected.columns) == sorted_rows(touched, expected.columns)


def test_totals_are_read_from_the_touched_days_only(spark, scratch_dir):
    """Three days, then a batch for the last of them: its totals pass over the rows of the others."""
    read = []

    def merge(shares):
        read.append(shares)
        return counts.COALESCED_UPDATES.merge(shares)

    report = replace(counts.COALESCED_UPDATES, merge=merge)
    for batch_id, days in enumerate([(0, 1, 2), (2,)]):
        rows = [(f"A{d}", 10 * batch_id + d, "CREDIT", "5.00", 86_400_000 * d + batch_id) for d in days]
        counts.keep_report(report, settle(txn_frame(spark, rows))[0], batch_id, scratch_dir)
    assert "EqualTo(flush_day,1970-01-03)" in read[-1]._jdf.queryExecution().toString()
    assert [r.account_id for r in counts.read_totals(spark, scratch_dir, 1).collect()] == ["A2"]


def test_shares_are_rewritten_once_per_level(spark, scratch_dir):
    """Sixteen batches of one row each: every level holds all rows once."""
    add = counts.STATUS_COUNTS.merge
    for batch_id in range(16):
        counts.write_share(spark.createDataFrame([(str(batch_id), 1)], "status string, n long"), batch_id, scratch_dir, add, fan=4)
    assert spark.read.parquet(f"{scratch_dir}/batches=*").count() == 3 * 16
    assert len(counts._shares(spark, scratch_dir)) == 1 and len(counts._shares(spark, scratch_dir, last=14)) == 3 + 3
    assert counts.read_shares(spark, scratch_dir, add).count() == 16


def _log_rows(spark):
    """Made-up records of one account, two of them in the same millisecond."""
    rows = [("A", "CREDIT", 10, 1_000_000), ("A", "DEBIT", 3, 2_000_400), ("A", "CREDIT", 4, 2_000_100), ("B", "CREDIT", 1, 5)]
    payload = '{"account_id":"%s","transaction_id":"T%d","transaction_type":"%s","value":%d,"processed_timestamp":7}'
    return spark.createDataFrame([(payload % (a, i, kind, value), i, t) for i, (a, kind, value, t) in enumerate(rows)],
                                 "value string, offset long, t long").selectExpr(
        "cast('k' as binary) as key", "cast(value as binary) as value", "'account-transactions' as topic",
        "cast(9 - offset as int) as partition", "offset", "timestamp_micros(t) as timestamp")


def test_newest_balance_record_holds_the_final_state(spark, scratch_dir):
    data, work = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "work")
    _log_rows(spark).write.parquet(f"{data}/txn_log.parquet")
    topics.settle_topic(spark, data, work_dir=work)
    replayed = {k: f"{work}/stream/{k}" for k in ("ledger", "quarantine", "ledger_log", "balance_log")}
    logs.settle_topic(spark.readStream.schema(_log_rows(spark).schema).parquet(f"{data}/txn_log.parquet"),
                      f"{work}/checkpoint", replayed)
    for log in (read_log(spark, f"{work}/account-balance"), read_batches(spark, replayed["balance_log"])):
        newest = topics.latest_per_key(log).select(F.col("value").cast("string").alias("v")).collect()
        assert {(r.v.split('"')[3], float(r.v.split('current_balance":')[1].split(",")[0])) for r in newest} == \
            {("A", 11.0), ("B", 1.0)}


def test_accounts_open_from_stored_balances(spark, scratch_dir):
    txns = txn_frame(spark, _rows())
    ids = [r[0] for r in txns.select("account_id").filter("account_id is not null").distinct().collect()]
    stored = spark.createDataFrame([(a, 100 * i, 5, 10 * i) for i, a in enumerate(sorted(ids)[::2])],
                                   "account_id string, cents long, last_update_timestamp long, last_transaction_update_id long"
                                   ).selectExpr("account_id", "cast(cents / 100 as decimal(18,2)) as current_balance",
                                                "last_update_timestamp", "last_transaction_update_id")
    stored.write.parquet(f"{scratch_dir}/stored")
    opening = spark.readStream.schema(stored.schema).parquet(f"{scratch_dir}/stored")
    replay.replay(txns, ["seq"], f"{scratch_dir}/landing", lambda rows: run_stream(
        settle_stream(rows, opening=opening), f"{scratch_dir}/checkpoint",
        lambda b, i: write_micro_batch(b, i, {"ledger": decisions}, {"ledger": f"{scratch_dir}/ledger"})))
    expected, _ = settle(txns, opening=stored)
    found = read_batches(spark, f"{scratch_dir}/ledger").select(*expected.columns)
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0


def test_a_stream_can_run_until_stopped(spark, scratch_dir):
    txns = txn_frame(spark, _rows())
    txns.write.parquet(f"{scratch_dir}/landing")
    query = run_stream(settle_stream(spark.readStream.schema(txns.schema).parquet(f"{scratch_dir}/landing")),
                       f"{scratch_dir}/checkpoint", lambda b, i: b.write.format("noop").mode("append").save(), every="1 second")
    assert query.isActive
    query.processAllAvailable()
    query.stop()


def test_state_is_kept_by_buckets_of_accounts(spark, scratch_dir):
    """Three accounts for every bucket, seen twice: as many states, but no more groups than buckets."""
    accounts = [f"A{i}" for i in range(3 * BUCKETS)]
    txns = txn_frame(spark, [(a, 2 * i + k, "CREDIT", i + k, k) for i, a in enumerate(accounts) for k in range(2)])
    replay.replay(txns, ["processed_timestamp", "seq"], f"{scratch_dir}/landing", lambda rows: run_stream(
        settle_stream(rows), f"{scratch_dir}/checkpoint", lambda b, i: b.write.format("noop").mode("append").save()))
    assert spark.read.format("statestore").load(f"{scratch_dir}/checkpoint").count() <= BUCKETS
    found = {r.account_id: r.current_balance for r in read_state(spark, f"{scratch_dir}/checkpoint").collect()}
    assert found == {a: 2 * i + 1 for i, a in enumerate(accounts)}


def test_state_is_dealt_by_cores_however_many_shuffle_partitions_are_set(spark, scratch_dir):
    """Every partition of the state is saved after every micro-batch: 500 would be saved for one row."""
    setting, txns = "spark.sql.shuffle.partitions", txn_frame(spark, [("ACC_R", 1, "CREDIT", "5.00", 10)])
    txns.write.parquet(f"{scratch_dir}/landing")
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "500")
    try:
        run_stream(settle_stream(spark.readStream.schema(txns.schema).parquet(f"{scratch_dir}/landing")),
                   f"{scratch_dir}/checkpoint", lambda b, i: b.write.format("noop").mode("append").save())
        assert spark.conf.get(setting) == "500"
    finally:
        spark.conf.set(setting, usual)
    kept = spark.read.format("state-metadata").load(f"{scratch_dir}/checkpoint").first().numPartitions
    assert kept == max(LEAST_TASKS, 2 * spark.sparkContext.defaultParallelism)


def test_amounts_pass_the_stream_unchanged(spark, scratch_dir):
    """The largest and finest amounts that fit, and none at all."""
    values = ["999999999999.999999", "-999999999999.999999", "0.000001", "-0.000001", None]
    txns = txn_frame(spark, [("ACC_R", i, "TRANSFER", v, 10) for i, v in enumerate(values)])
    txns.write.parquet(f"{scratch_dir}/landing")
    run_stream(
        settle_stream(spark.readStream.schema(txns.schema).parquet(f"{scratch_dir}/landing")), f"{scratch_dir}/checkpoint",
        lambda b, i: write_micro_batch(b, i, {"ledger": decisions}, {"ledger": f"{scratch_dir}/ledger"}))
    found = read_batches(spark, f"{scratch_dir}/ledger")
    assert found.schema["value"].dataType == txns.schema["value"].dataType
    assert [None if r.value is None else f"{r.value:f}" for r in found.orderBy("seq").collect()] == values


def test_a_table_is_replayed_in_order_and_resumed_once(spark, scratch_dir):
    """Seven slices in two runs of the stream; no micro-batch holds a row older than the one before."""
    runs, found = [], []
    replay.replay(spark.range(70).toDF("seq"), ["seq"], f"{scratch_dir}/landing", lambda rows: runs.append(run_stream(
        rows, f"{scratch_dir}/checkpoint", lambda b, i: found.append(sorted(r.seq for r in b.collect())))), slice_rows=10)
    assert len(runs) == 2 and len(found) > 2
    assert [seq for batch in found for seq in batch] == list(range(70))


def test_state_is_saved_without_checksum_files(spark, scratch_dir):
    """Two executors may save one snapshot at once; a checksum of the other's file would stop the stream."""
    setting, txns = "spark.sql.streaming.checkpoint.fileChecksum.enabled", txn_frame(spark, [("ACC_R", 1, "CREDIT", "5.00", 10)])
    txns.write.parquet(f"{scratch_dir}/landing")
    usual = spark.conf.get(setting)
    run_stream(settle_stream(spark.readStream.schema(txns.schema).parquet(f"{scratch_dir}/landing")),
               f"{scratch_dir}/checkpoint", lambda b, i: b.write.format("noop").mode("append").save())
    saved = [name for _, _, names in os.walk(f"{scratch_dir}/checkpoint/state") for name in names if not name.startswith(".")]
    assert "1.delta" in saved and not [name for name in saved if name.endswith(".crc")]
    assert spark.conf.get(setting) == usual
    assert [r.account_id for r in read_state(spark, f"{scratch_dir}/checkpoint").collect()] == ["ACC_R"]
