"""Jobs that start from, or produce, the balance table, against a plain-Python fold."""

import os

import pytest

from brute import rows_of, settle
from kontor.plans import settlement as S
from kontor.sources.tables import estimated_bytes


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    d = os.path.join(data_dir, request.param)
    txns = rows_of(os.path.join(d, "account_txns.parquet"))
    opening = rows_of(os.path.join(d, "opening_balances.parquet"))
    return d, txns, opening


def _state(r):
    return (r.current_balance, r.last_update_timestamp, r.last_transaction_update_id)


def test_settle_from_balances(spark, tables):
    d, txns, opening = tables
    expected, _ = settle(txns, opening)
    got = {r.seq: (r.status, r.current_balance, r.last_update_timestamp, r.last_transaction_update_id)
           for r in S.settle_from_balances(spark, d).collect()}
    assert got == expected


def _merged_expectation(txns, opening):
    _, final = settle(txns, opening)
    touched = {r["account_id"] for r in txns if r["account_id"] is not None and r["processed_timestamp"] is not None
               and not (r["transaction_type"] in ("CREDIT", "DEBIT") and r["value"] is None)}
    out = {a: final[a] for a in touched}
    for o in opening:
        if o["account_id"] not in touched:
            out[o["account_id"]] = (o["current_balance"], o["last_update_timestamp"], o["last_transaction_update_id"])
    return out


def test_merge_balances(spark, tables):
    d, txns, opening = tables
    got = {r.account_id: _state(r) for r in S.merge_balances(spark, d).collect()}
    assert got == _merged_expectation(txns, opening)


def test_daily_chain_resumes_and_equals_merge(spark, tables, scratch_dir):
    d, txns, opening = tables
    work = os.path.join(scratch_dir, "chain")
    S.settle_daily_chain(spark, d, work_dir=work, max_days=3)
    resumed = S.settle_daily_chain(spark, d, work_dir=work)
    got = {r.account_id: _state(r) for r in resumed.collect()}
    assert got == _merged_expectation(txns, opening)
    again = S.settle_daily_chain(spark, d, work_dir=work)
    assert {r.account_id: _state(r) for r in again.collect()} == got


def test_daily_chain_judges_a_day_by_its_own_size(spark, tables, scratch_dir, monkeypatch):
    seen, work = [], os.path.join(scratch_dir, "chain")
    monkeypatch.setattr("kontor.operators.settle.large_accounts", lambda rows, *_: seen.append(estimated_bytes(rows)))
    S.settle_daily_chain(spark, tables[0], work_dir=work, max_days=4)
    assert len(seen) == 4 and sum(seen) < estimated_bytes(spark.read.parquet(f"{work}/by_day"))


def test_dormant_and_new_accounts(spark, tables):
    d, txns, opening = tables
    seen = {r["account_id"] for r in txns}
    stored = {o["account_id"] for o in opening}
    dormant = {r.account_id for r in S.dormant_accounts(spark, d).collect()}
    assert dormant == stored - seen
    expected, _ = settle(txns)
    firsts = {}
    for r in sorted(txns, key=lambda r: r["seq"]):
        if r["seq"] in expected and r["account_id"] not in firsts:
            firsts[r["account_id"]] = (r["seq"], r["record_ts"], expected[r["seq"]][0])
    want = {a: v for a, v in firsts.items() if a not in stored}
    got = {r.account_id: (r.first_seq, r.opened_ts, r.first_status) for r in S.new_accounts(spark, d).collect()}
    assert got == want


def test_lookups_equal_filtered_ledger(spark, tables):
    d, txns, _ = tables
    expected, final = settle(txns)
    lookup = {r.account_id: _state(r) for r in S.balance_lookup(spark, d).collect()}
    assert lookup and all(final[a] == s for a, s in lookup.items())
    statement = S.account_statement(spark, d).orderBy("line").collect()
    assert [r.line for r in statement] == list(range(1, len(statement) + 1))
    assert [r.seq for r in statement] == sorted(r.seq for r in statement)
    for r in statement:
        assert (r.status, r.current_balance, r.last_update_timestamp, r.last_transaction_update_id) == expected[r.seq]
    ids = S.transaction_status_lookup(spark, d).collect()
    for r in ids:
        assert (r.status, r.current_balance) == expected[r.seq][:2]


def test_audit_tap_counts(spark, tables):
    d, txns, _ = tables
    expected, _ = settle(txns)
    got = {r.stage: r.n for r in S.audit_tap(spark, d).collect()}
    statuses = [s for s, *_ in expected.values()]
    assert got["received"] == len(txns)
    assert got["quarantined"] == len(txns) - len(expected)
    assert got["completed"] == statuses.count("COMPLETED")
    assert got["rejected"] == statuses.count("REJECTED")
    assert got["failed"] == statuses.count("FAILED")
    assert got["balance_updates"] == len(expected)
