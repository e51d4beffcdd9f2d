"""Plain-Python settlement of small tables, for comparison with the Spark jobs."""

from decimal import ROUND_HALF_DOWN, Decimal

import pyarrow.parquet as pq


def rows_of(path):
    return pq.read_table(path).to_pylist()


def valid(row):
    if row["account_id"] is None or row["processed_timestamp"] is None:
        return False
    return not (row["transaction_type"] in ("CREDIT", "DEBIT") and row["value"] is None)


def settle(txns, opening=None):
    """Return {seq: (status, balance, update, mark)} and {account: final state}."""
    state = {}
    for o in opening or []:
        state[o["account_id"]] = (o["current_balance"] or Decimal("0.00"), o["last_update_timestamp"] or 0,
                                  o["last_transaction_update_id"] or 0)
    out = {}
    for r in sorted((r for r in txns if valid(r)), key=lambda r: r["seq"]):
        b, u, m = state.get(r["account_id"], (Decimal("0.00"), 0, 0))
        t, ty, v = r["processed_timestamp"], r["transaction_type"], r["value"]
        if m > t:
            status = "REJECTED"
        elif ty == "DEBIT" and b < v:
            status = "REJECTED"
        elif ty in ("DEBIT", "CREDIT"):
            b = (b - v if ty == "DEBIT" else b + v).quantize(Decimal("0.01"), rounding=ROUND_HALF_DOWN)
            u, m, status = r["record_ts"], t, "COMPLETED"
        else:
            status = "FAILED"
        state[r["account_id"]] = (b, u, m)
        out[r["seq"]] = (status, b, u, m)
    return out, state
