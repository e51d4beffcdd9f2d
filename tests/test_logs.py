"""Log jobs (staging, publishing, retention, compaction, audits) against brute force."""

import datetime as dt
import hashlib
import json
import os
from decimal import Decimal, ROUND_HALF_DOWN

import pyarrow.parquet as pq
import pytest

from oracle import assert_same

from kontor.functions.ids import CROCKFORD
from kontor.plans import settlement as S
from kontor.plans import settlement_sql as Q
from kontor.plans import topics


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def _order(r):
    return (r["timestamp"], r["partition"], r["offset"])


def test_stamp_times_and_retention(spark, d):
    assert_same(topics.stamp_times(spark, d), d, Q.STAMP_TIMES_SQL)
    assert_same(topics.retain_recent(spark, d), d, Q.RETAIN_RECENT_SQL)


def test_stage_by_account_laws(spark, d):
    staged = topics.stage_by_account(spark, d).collect()
    kept = topics.decode_transactions(spark, d).count()
    assert len(staged) == kept
    assert len({(r.staged_partition, r.staged_offset) for r in staged}) == len(staged)
    log = {(r["partition"], r["offset"]): r["timestamp"] for r in _rows(d, "txn_log")}
    by_account = {}
    for r in staged:
        by_account.setdefault(r.account_id, []).append(r)
    for rows in by_account.values():
        assert len({r.staged_partition for r in rows}) == 1
        rows.sort(key=lambda r: (log[(r.source_partition, r.source_offset)], r.source_partition, r.source_offset))
        offsets = [r.staged_offset for r in rows]
        assert offsets == sorted(offsets) and len(set(offsets)) == len(offsets)


def test_publish_is_idempotent(spark, d, scratch_dir):
    root = os.path.join(scratch_dir, "topic")
    first = topics.publish_transactions(spark, d, log_root=root, batch_id="7").count()
    # a retried write of the same batch replaces it instead of adding copies
    again = topics.publish_transactions(spark, d, log_root=root, batch_id="7")
    encoded = topics.encode_transactions(spark, d).select("key", "value")
    assert again.count() == first == encoded.count()
    assert spark.read.parquet(root).count() == encoded.count()
    assert again.select("key", "value").exceptAll(encoded).count() == 0
    parts = {}
    for r in again.collect():
        assert 0 <= r.partition < 10 and r.topic == "account-transactions"
        assert parts.setdefault(r.key, r.partition) == r.partition


def _decode_balance(value):
    if value is None:
        return "tomb"
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, json.JSONDecodeError):
        return None
    if not isinstance(obj, dict):
        return None
    b = obj.get("current_balance")
    return (obj.get("account_id"), None if b is None else Decimal(str(b)).quantize(Decimal("0.01")))


def _newest_balances(d):
    newest = {}
    for r in _rows(d, "balance_log"):
        if r["key"] not in newest or _order(r) > _order(newest[r["key"]]):
            newest[r["key"]] = r
    decoded = {k.decode("utf-8"): _decode_balance(r["value"]) for k, r in newest.items()}
    return {k: v for k, v in decoded.items() if v not in ("tomb", None)}


def test_latest_balances_brute_force(spark, d):
    got = topics.latest_balances(spark, d).collect()
    assert {r.key: (r.account_id, r.current_balance) for r in got} == _newest_balances(d)
    assert len(got) == len({r.key for r in got})


def test_enforce_topic_policies_brute_force(spark, d):
    policies = {p["topic"]: p for p in _rows(d, "topic_policies")}
    as_of = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    want = set()
    newest = {}
    for name in ("txn_log", "balance_log", "ledger_log"):
        for r in _rows(d, name):
            p = policies.get(r["topic"])
            if p is None:
                want.add((r["topic"], r["partition"], r["offset"]))
            elif p["cleanup_policy"] == "delete":
                if r["timestamp"] >= as_of - dt.timedelta(milliseconds=p["retention_ms"]):
                    want.add((r["topic"], r["partition"], r["offset"]))
            else:
                k = (r["topic"], r["key"])
                if k not in newest or _order(r) > _order(newest[k]):
                    newest[k] = r
    want |= {(r["topic"], r["partition"], r["offset"]) for r in newest.values() if r["value"] is not None}
    got = topics.enforce_topic_policies(spark, d).collect()
    assert len(got) == len(want)
    assert {(r.topic, r.partition, r.offset) for r in got} == want


def _ledger_records(d, spark):
    rows = topics.ledger_balances(spark, d).select(
        "key", "timestamp", "partition", "offset", "account_id", "status", "transaction_type", "value",
        "current_balance").collect()
    return sorted(rows, key=lambda r: (r.key, r.timestamp, r.partition, r.offset))


def test_verify_ledger_chain_brute_force(spark, d):
    want = set()
    prev = {}
    for r in _ledger_records(d, spark):
        if r.key in prev:
            before = prev[r.key]
            if r.status in ("REJECTED", "FAILED"):
                exp = before
            elif r.status == "COMPLETED" and r.transaction_type in ("CREDIT", "DEBIT") and r.value is not None:
                x = before + r.value if r.transaction_type == "CREDIT" else before - r.value
                exp = x.quantize(Decimal("0.01"), rounding=ROUND_HALF_DOWN)
            else:
                exp = None
            if exp is None or exp != r.current_balance:
                want.add((r.partition, r.offset, exp, r.current_balance))
        prev[r.key] = r.current_balance
    got = {(r.partition, r.offset, r.expected, r.actual) for r in topics.verify_ledger_chain(spark, d).collect()}
    assert got == want


def _newest_ledger_balances(d):
    newest = {}
    for r in _rows(d, "ledger_log"):
        try:
            balance = json.loads(r["value"])["balance"]["current_balance"]
        except (TypeError, ValueError, KeyError):
            continue
        if balance is not None and (r["key"] not in newest or _order(r) > newest[r["key"]][0]):
            newest[r["key"]] = (_order(r), Decimal(str(balance)).quantize(Decimal("0.01")))
    return {k.decode("utf-8"): v for k, (_, v) in newest.items()}


def test_reconcile_brute_force(spark, d):
    topic = {k: balance for k, (_, balance) in _newest_balances(d).items()}
    ledger = _newest_ledger_balances(d)
    want = {}
    for key in topic.keys() | ledger.keys():
        state = ("only_topic" if key not in ledger else "only_ledger" if key not in topic
                 else "match" if topic[key] == ledger[key] else "mismatch")
        want[key] = (ledger.get(key), topic.get(key), state)
    rows = topics.reconcile_balance_topics(spark, d).collect()
    assert {r.key: (r.ledger_balance, r.topic_balance, r.state) for r in rows} == want and len(rows) == len(want)


def _ulid(ms, account):
    digest = hashlib.sha256(account.encode("utf-8")).digest()[:10]
    n = ((ms & ((1 << 48) - 1)) << 80) | int.from_bytes(digest, "big")
    return "".join(CROCKFORD[(n >> (5 * i)) & 31] for i in range(25, -1, -1))


def test_assign_ids_brute_force(spark, d):
    seen = {}
    want = {}
    for r in sorted(_rows(d, "account_txns"), key=lambda r: r["seq"]):
        if r["account_id"] is None or r["processed_timestamp"] is None:
            want[r["seq"]] = None
            continue
        n = seen.get(r["account_id"], 0)
        seen[r["account_id"]] = n + 1
        want[r["seq"]] = _ulid(r["processed_timestamp"] + n, r["account_id"])
    got = {r.seq: r.ulid for r in S.assign_ids(spark, d).collect()}
    assert got == want


def test_balance_log_compacts_to_current_balances(spark, d, scratch_dir):
    from pyspark.sql import functions as F

    root = os.path.join(scratch_dir, "balances")
    topics.write_balances(spark, d, log_root=root, batch_id="1")
    log = spark.read.parquet(root)
    newest = (log.groupBy("key").agg(F.max_by("value", "offset").alias("value"))
              .select(F.from_json(F.col("value").cast("string"),
                                  "account_id string, current_balance decimal(18,2), last_update_timestamp long, "
                                  "last_transaction_update_id long").alias("b")).select("b.*"))
    current = S.current_balances(spark, d)
    assert newest.exceptAll(current).count() == 0 and current.exceptAll(newest).count() == 0


def test_decision_records_follow_coalesced_updates(spark, d):
    from pyspark.sql import functions as F

    written = topics.write_decisions(spark, d)
    parsed = written.select("account_id", "flush_day", F.from_json(
        F.col("value").cast("string"), "transaction_id string, status string, reason string").alias("t"))
    updates = S.coalesced_updates(spark, d).select("account_id", "flush_day", "transaction_id", "status", "reason")
    got = parsed.select("account_id", "flush_day", "t.*")
    assert got.exceptAll(updates).count() == 0 and updates.exceptAll(got).count() == 0
    assert written.filter(F.col("key") != F.encode("account_id", "UTF-8")).count() == 0


def test_rekey_keeps_payload_and_uses_account(spark, d):
    from pyspark.sql import functions as F

    rekeyed = topics.rekey_by_account(spark, d)
    typed = topics.decode_transactions(spark, d).select("partition", "offset", "account_id")
    joined = rekeyed.join(typed, ["partition", "offset"])
    assert joined.count() == rekeyed.count() == typed.count()
    assert joined.filter(F.col("key") != F.col("account_id")).count() == 0
    log = spark.read.parquet(os.path.join(d, "txn_log.parquet")).select(
        "partition", "offset", F.col("value").alias("raw"), F.col("key").cast("string").alias("raw_key"))
    same = rekeyed.join(log, ["partition", "offset"])
    assert same.filter((F.col("value") != F.col("raw")) | ~F.col("old_key").eqNullSafe(F.col("raw_key"))).count() == 0
