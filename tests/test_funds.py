"""Fund tracing, interest, reprocessing, repairs and held-back settlement against plain-Python results."""

import datetime as dt
import json
import os
import re
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from brute import rows_of, settle, valid
from pyspark.sql import functions as F
from kontor.plans import funds
from kontor.streaming import replay, waiting

UTC = dt.timezone.utc
STATE = ["status", "current_balance", "last_update_timestamp", "last_transaction_update_id"]


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def millis(t):
    return int(t.replace(tzinfo=UTC).timestamp() * 1_000_000) // 1000


def test_traced_funds(spark, folder):
    txns = [r for r in rows_of(f"{folder}/account_txns.parquet") if valid(r)]
    out, _ = settle(txns)
    queues, before = defaultdict(lambda: ([], [])), defaultdict(Decimal)
    for r in sorted(txns, key=lambda r: r["seq"]):
        balance = out[r["seq"]][1]
        change, before[r["account_id"]] = balance - before[r["account_id"]], balance
        if change:
            queues[r["account_id"]][change < 0].append([r["seq"], abs(change)])
    expected = set()
    for account, (came, went) in queues.items():
        i = j = 0
        while i < len(came) and j < len(went):
            shared = min(came[i][1], went[j][1])
            expected.add((account, came[i][0], went[j][0], shared))
            came[i][1] -= shared
            went[j][1] -= shared
            i, j = i + (not came[i][1]), j + (not went[j][1])
    found = funds.trace_funds(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_interest_postings(spark, folder):
    txns, stored = rows_of(f"{folder}/account_txns.parquet"), rows_of(f"{folder}/opening_balances.parquet")
    month = lambda ms: (lambda t: (t.year, t.month))(dt.datetime.fromtimestamp(ms / 1000, UTC))
    start_of = lambda m: int(dt.datetime(*m, 1, tzinfo=UTC).timestamp()) * 1000
    following = lambda m: (m[0] + m[1] // 12, m[1] % 12 + 1)
    rows = sorted((r for r in txns if valid(r)), key=lambda r: (r["record_ts"], r["seq"]))
    state = {r["account_id"]: {**r, "current_balance": r["current_balance"] or Decimal(0)} for r in stored}
    for r in rows:
        state.setdefault(r["account_id"], {"account_id": r["account_id"], "current_balance": Decimal(0),
                                           "last_update_timestamp": 0, "last_transaction_update_id": 0})
    at, last, expected = month(min(r["record_ts"] for r in txns)), month(max(r["record_ts"] for r in txns)), {}
    step = lambda batch: settle([{**r, "seq": i} for i, r in enumerate(batch)], state.values())

    def keep(ends):
        for a, (b, u, m) in ends.items():
            state[a] = {"account_id": a, "current_balance": b, "last_update_timestamp": u, "last_transaction_update_id": m}

    while at <= last:
        first, end = start_of(at), start_of(following(at))
        batch = [r for r in rows if month(r["record_ts"]) == at]
        area = {a: Fraction(s["current_balance"]) * (end - first) for a, s in state.items()}
        balance = {a: s["current_balance"] for a, s in state.items()}
        out, ends = step(batch)
        for i, r in enumerate(batch):
            area[r["account_id"]] += Fraction(out[i][1] - balance[r["account_id"]]) * (end - r["record_ts"])
            balance[r["account_id"]] = out[i][1]
        keep(ends)
        interest = {}
        for a, x in area.items():
            exact = x / (end - first) / 400 * 100
            cents = int(exact + Fraction(1, 2)) if exact > 0 else 0
            if cents:
                interest[a] = Decimal(cents) / 100
        postings = [{"account_id": a, "transaction_type": "CREDIT", "value": v, "processed_timestamp": end, "record_ts": end}
                    for a, v in interest.items()]
        out, ends = step(postings)
        keep(ends)
        status = {r["account_id"]: out[i][0] for i, r in enumerate(postings)}
        for a, x in area.items():
            expected[a, dt.date(*at, 1)] = (float(x / (end - first)), interest.get(a, Decimal(0)), status.get(a), state[a]["current_balance"])
        at = following(at)
    found = {(r.account_id, r.month): tuple(r)[2:] for r in funds.interest_postings(spark, folder).collect()}
    assert set(found) == set(expected)
    for key, row in expected.items():
        assert found[key][0] == pytest.approx(row[0], rel=1e-9, abs=1e-9) and found[key][1:] == row[1:], key


@pytest.mark.parametrize("slice_rows", [100, 1_000_000])
def test_settlement_after_wait(spark, data_dir, slice_rows, monkeypatch):
    folder, day = f"{data_dir}/sf0.001", 86_400_000
    monkeypatch.setattr(replay.replay, "__defaults__", (slice_rows, None))
    txns = [r for r in rows_of(f"{folder}/account_txns.parquet") if valid(r)]
    for r in txns:
        r.update(arrived=r["record_ts"], record_ts=max(r["record_ts"], r["processed_timestamp"] + day), name=r["seq"])
    txns.sort(key=lambda r: (r["record_ts"], r["processed_timestamp"], r["seq"]))
    out, _ = settle([{**r, "seq": i} for i, r in enumerate(txns)])
    found = replay.settle_after_wait(spark, folder).collect()
    assert len(found) == len(txns)
    assert {r.seq: (*[r[c] for c in STATE], r.processed_timestamp) for r in found} == {
        r["name"]: (*out[i], r["record_ts"]) for i, r in enumerate(txns)}


def test_a_waiting_stream_reads_each_slice_once(spark, data_dir, scratch_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/account_txns.parquet")
    for part in (0, 1):
        table.filter(F.col("seq") % 2 == part).coalesce(1).write.parquet(f"{scratch_dir}/landing/part{part}")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/landing/*")
    waiting.settle_after_wait(rows.mapInArrow(counted, table.schema), f"{scratch_dir}/checkpoint", scratch_dir, 86_400_000)
    assert read.value == table.count()
