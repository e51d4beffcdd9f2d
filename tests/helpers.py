from decimal import Decimal

from kontor.schemas import FOLD_INPUT


def txn_frame(spark, rows):
    """rows: (account, seq, type, value, t[, record_ts]) tuples."""
    out = []
    for r in rows:
        account, seq, ttype, value, t = r[:5]
        record_ts = r[5] if len(r) > 5 else (t + 1 if t is not None else 0)
        out.append((seq, account, f"TXN_{account}_{seq}", ttype,
                    None if value is None else Decimal(str(value)), None, None, t, record_ts))
    return spark.createDataFrame(out, FOLD_INPUT)
