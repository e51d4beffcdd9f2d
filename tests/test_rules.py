"""Settlement rules on hand-made accounts: each row states its expected outcome."""

import random
from decimal import Decimal

from helpers import txn_frame

from kontor.operators.fold import fold_rows, TYPE_CREDIT, TYPE_DEBIT
from kontor.operators.settle import settle

# Hand-made accounts, one rule edge per row:
# account, seq, type, value, t, expected status, balance, mark
EDGE_CASES = [
    ("ACC_EXACT", 1, "CREDIT", "10.00", 100, "COMPLETED", "10.00", 100),
    ("ACC_EXACT", 2, "DEBIT", "10.01", 101, "REJECTED", "10.00", 100),
    ("ACC_EXACT", 3, "DEBIT", "10.00", 102, "COMPLETED", "0.00", 102),
    ("ACC_EXACT", 4, "DEBIT", "0.00", 103, "COMPLETED", "0.00", 103),
    ("ACC_FIRST", 1, "DEBIT", "5.00", 100, "REJECTED", "0.00", 0),
    ("ACC_STALE", 1, "CREDIT", "10.00", 200, "COMPLETED", "10.00", 200),
    ("ACC_STALE", 2, "CREDIT", "1.00", 199, "REJECTED", "10.00", 200),
    ("ACC_STALE", 3, "DEBIT", "99.00", 150, "REJECTED", "10.00", 200),
    ("ACC_STALE", 4, None, "1.00", 150, "REJECTED", "10.00", 200),
    ("ACC_DUP", 1, "CREDIT", "10.00", 100, "COMPLETED", "10.00", 100),
    ("ACC_DUP", 2, "CREDIT", "10.00", 100, "COMPLETED", "20.00", 100),
    ("ACC_MARK", 1, "CREDIT", "10.00", 100, "COMPLETED", "10.00", 100),
    ("ACC_MARK", 2, "DEBIT", "50.00", 300, "REJECTED", "10.00", 100),
    ("ACC_MARK", 3, None, None, 400, "FAILED", "10.00", 100),
    ("ACC_MARK", 4, "DEBIT", "4.00", 200, "COMPLETED", "6.00", 200),
    ("ACC_NEG", 1, "CREDIT", "-5.00", 100, "COMPLETED", "-5.00", 100),
    ("ACC_NEG", 2, "DEBIT", "0.00", 101, "REJECTED", "-5.00", 100),
    ("ACC_NEG", 3, "DEBIT", "-7.00", 102, "COMPLETED", "2.00", 102),
    ("ACC_ROUND", 1, "CREDIT", "0.005", 100, "COMPLETED", "0.00", 100),
    ("ACC_ROUND", 2, "CREDIT", "0.005", 101, "COMPLETED", "0.00", 101),
    ("ACC_ROUND", 3, "CREDIT", "0.015", 102, "COMPLETED", "0.01", 102),
    ("ACC_ROUND", 4, "CREDIT", "0.006", 103, "COMPLETED", "0.02", 103),
    ("ACC_ROUND", 5, "DEBIT", "0.021", 104, "REJECTED", "0.02", 103),
    ("ACC_NEGTIE", 1, "CREDIT", "-0.015", 100, "COMPLETED", "-0.01", 100),
    ("ACC_EPOCH", 1, "CREDIT", "1.00", -1, "REJECTED", "0.00", 0),
    ("ACC_EPOCH", 2, "CREDIT", "1.00", 0, "COMPLETED", "1.00", 0),
    ("ACC_CASE", 1, "credit", "1.00", 5, "FAILED", "0.00", 0),
    ("ACC_CASE", 2, " DEBIT", "1.00", 6, "FAILED", "0.00", 0),
    ("ACC_CASE", 3, "TRANSFER", None, 7, "FAILED", "0.00", 0),
]


def test_edge_cases_shuffled(spark):
    rows = [r[:5] for r in EDGE_CASES]
    random.Random(7).shuffle(rows)
    # a global seq keeps each account's order and interleaves accounts
    seqd = [(a, s * 100 + i, ty, v, t) for i, (a, s, ty, v, t) in enumerate(rows)]
    ledger, quarantine = settle(txn_frame(spark, seqd))
    got = {(r.account_id, r.seq // 100): r for r in ledger.collect()}
    assert quarantine.count() == 0
    assert len(got) == len(EDGE_CASES)
    for account, seq, _, _, _, status, balance, mark in EDGE_CASES:
        r = got[(account, seq)]
        assert r.status == status, (account, seq, r)
        assert r.current_balance == Decimal(balance), (account, seq, r)
        assert r.last_transaction_update_id == mark, (account, seq, r)


def test_five_step_account_ends_at_zero(spark):
    rows = [("ACC_01", 1, "CREDIT", 1000, 1000), ("ACC_01", 2, "DEBIT", 500, 1001),
            ("ACC_01", 3, "DEBIT", 5000, 1002), ("ACC_01", 4, "CREDIT", 1000, 1003),
            ("ACC_01", 5, "DEBIT", 1500, 1004)]
    for variant in (rows, [r[:4] + (1000,) for r in rows]):
        ledger, _ = settle(txn_frame(spark, variant))
        out = ledger.orderBy("seq").collect()
        assert [r.status for r in out] == ["COMPLETED", "COMPLETED", "REJECTED", "COMPLETED", "COMPLETED"]
        assert out[2].reason == "Insufficient funds."
        assert out[-1].current_balance == Decimal("0.00")
        assert [r.processed_timestamp for r in out] == [r[4] + 1 for r in variant]


def test_quarantine_causes(spark):
    rows = [(None, 1, "CREDIT", 1, 5), ("ACC_Q", 2, "CREDIT", 1, None),
            ("ACC_Q", 3, "DEBIT", None, 5), ("ACC_Q", 4, "TRANSFER", None, 5)]
    ledger, quarantine = settle(txn_frame(spark, rows))
    assert sorted((r.seq, r.cause) for r in quarantine.collect()) == [
        (1, "no_account"), (2, "no_timestamp"), (3, "no_value")]
    assert [(r.seq, r.status) for r in ledger.collect()] == [(4, "FAILED")]


def test_fold_rows_direct():
    o, b, m, u, state = fold_rows([TYPE_CREDIT, TYPE_DEBIT, TYPE_DEBIT], [1_000_000, 2_000_000, 500_000],
                                  [1, 2, 3], [10, 20, 30], (0, 0, 0))
    assert b == [100, 100, 50] and m == [1, 1, 3] and u == [10, 10, 30]
    assert state == (50, 3, 30)
