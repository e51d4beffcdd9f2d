"""Decoding and encoding of the JSON wire format."""

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kontor.plans import topics
from kontor.plans.settlement import _ledger
from kontor.schemas import KEYED_LOG
from kontor.sources import codec

GOOD = ('{"account_id":"ACC_01","transaction_id":"TXN_01","transaction_type":"CREDIT",'
        '"value":1000,"processed_timestamp":1000}')


def _log(spark, payloads):
    rows = [(None if p is None else (p.encode("utf-8") if isinstance(p, str) else p), i)
            for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "value binary, offset long")
    return df.selectExpr("cast('k' as binary) as key", "value", "'account-transactions' as topic",
                         "0 as partition", "offset", "timestamp_millis(offset) as timestamp")


# Payloads made up for the test; several are deliberately corrupted (truncated
# JSON, invalid UTF-8, wrong field names) to exercise the quarantine causes.
CASES = [
    (GOOD, None, "CREDIT", Decimal("1000")),
    ('{"account_id":"A","transaction_id":"T","transaction_type":"CREDIT","value":1,"processed_timestamp":5,'
     '"channel":"mobile"}', None, "CREDIT", Decimal("1")),
    ('{"account_id":"A","transaction_type":"DEBIT","value":"12.50","processed_timestamp":"5"}', None, "DEBIT",
     Decimal("12.5")),
    ("{'account_id':'A','transaction_type':'DEBIT','value':2,'processed_timestamp':5}", None, "DEBIT", Decimal("2")),
    ('{account_id:"A",transaction_type:"DEBIT",value:2,processed_timestamp:5}', None, "DEBIT", Decimal("2")),
    ('{"account_id":"A","transaction_type":"TRANSFER","value":2,"processed_timestamp":5}', None, None, Decimal("2")),
    ('{"account_id":"A","transaction_type":"credit","value":2,"processed_timestamp":5}', None, None, Decimal("2")),
    ('{"account_id":"A","value":2,"processed_timestamp":5}', None, None, Decimal("2")),
    ('{"account_id":"A","transaction_type":"TRANSFER","processed_timestamp":5}', None, None, None),
    ('{"accountId":"A","transaction_type":"CREDIT","value":2,"processed_timestamp":5}', "no_account", None, None),
    ('{"account_id":"A","transaction_type":"CREDIT","processed_timestamp":5}', "no_value", None, None),
    ('{"account_id":"A","transaction_type":"CREDIT","value":2}', "no_timestamp", None, None),
    ('{"account_id":"A","transaction_type":"CREDIT","value":2,"processed_timestamp":"1.5"}', "no_timestamp", None, None),
    ('{"account_id":"A","transaction_type":"CREDIT","value":1e12,"processed_timestamp":5}', "bad_value", None, None),
    ('{"account_id":"A","transaction_type":"CREDIT","value":-1e12,"processed_timestamp":5}', "bad_value", None, None),
    ('{"account_id":"A","transaction_type":"CREDIT","value":"1,000","processed_timestamp":5}', "bad_value", None, None),
    ('{"account_id":"A","transaction_type":"CREDIT","value":true,"processed_timestamp":5}', "bad_value", None, None),
    ('{"account_id":"A","transaction_type":"CREDIT","value":999999999999.99,"processed_timestamp":5}', None, "CREDIT",
     Decimal("999999999999.99")),
    ('{"account_id":null,"transaction_type":"CREDIT","value":2,"processed_timestamp":5}', "no_account", None, None),
    ('{"account_id":"A","transaction_ty', "malformed", None, None),
    ("[1, 2]", "malformed", None, None),
    ('"text"', "malformed", None, None),
    (b"\xff\xfe{}", "malformed", None, None),
    (GOOD + " junk", "malformed", None, None),
    (GOOD + GOOD, "malformed", None, None),
    (GOOD + "," + GOOD, "malformed", None, None),
    (GOOD + "]", "malformed", None, None),
    ("\n " + GOOD + " \n", None, "CREDIT", Decimal("1000")),
    ("null", "empty", None, None),
    ("\nnull\n", "empty", None, None),
    ("", "empty", None, None),
    (None, "empty", None, None),
]


def test_decode_cases(spark):
    got = {r.offset: r for r in codec.decode_transactions(_log(spark, [c[0] for c in CASES])).collect()}
    for i, (payload, cause, ttype, value) in enumerate(CASES):
        r = got[i]
        assert r.cause == cause, (payload, r)
        if cause is None:
            assert r.transaction_type == ttype, (payload, r)
            assert r.value == value, (payload, r)


def test_status_kept_only_when_known(spark):
    payloads = [GOOD[:-1] + ',"status":"PENDING"}', GOOD[:-1] + ',"status":"pending"}']
    got = sorted(codec.decode_transactions(_log(spark, payloads)).collect(), key=lambda r: r.offset)
    assert [r.status for r in got] == ["PENDING", None]


def _python_cause(payload):
    """Independent, plain-Python statement of the decode rules for well-formed JSON."""
    if payload is None or payload == b"":
        return "empty"
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed"
    if text.strip() == "null":
        return "empty"
    try:
        obj = json.loads(text)
    except json.JSONDecodeError:
        return None  # single quotes and bare names: left to the Spark parser
    if not isinstance(obj, dict):
        return "malformed"
    if obj.get("account_id") is None:
        return "no_account"
    ts = obj.get("processed_timestamp")
    if ts is None or isinstance(ts, bool) or not (isinstance(ts, int) or (isinstance(ts, str) and ts.strip().lstrip("-").isdigit())):
        return "no_timestamp"
    v = obj.get("value")
    if obj.get("transaction_type") in ("CREDIT", "DEBIT") and v is None:
        return "no_value"
    if v is not None:
        try:
            if isinstance(v, bool):
                raise ValueError
            d = Decimal(str(v)) if not isinstance(v, str) else Decimal(v)
            if isinstance(v, str) and not v.replace(".", "", 1).lstrip("-").isdigit():
                raise ValueError
        except Exception:
            return "bad_value"
        if abs(d) >= Decimal(10) ** 12:
            return "bad_value"
    return "ok"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_decode_partitions_the_log(spark, data_dir, tables):
    d = os.path.join(data_dir, tables)
    log = pq.read_table(os.path.join(d, "txn_log.parquet")).to_pylist()
    expected = {(r["partition"], r["offset"]): _python_cause(r["value"]) for r in log}
    good = topics.decode_transactions(spark, d).select("partition", "offset").collect()
    bad = topics.quarantine_bad_records(spark, d).collect()
    got = {(r.partition, r.offset): "ok" for r in good}
    for r in bad:
        assert (r.partition, r.offset) not in got
        got[(r.partition, r.offset)] = r.cause
    assert len(good) + len(bad) == len(log)
    assert set(got) == set(expected)
    for k, cause in expected.items():
        if cause is not None:
            assert got[k] == cause, (k, cause, got[k])


def test_encode_then_decode_round_trip(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    encoded = topics.encode_transactions(spark, d)
    log = encoded.selectExpr("key", "value", "'t' as topic", "0 as partition", "seq as offset",
                             "timestamp_millis(0) as timestamp")
    back = codec.decode_transactions(log)
    src = spark.read.parquet(os.path.join(d, "account_txns.parquet"))
    joined = back.join(src.withColumnRenamed("seq", "offset"), "offset")
    for r in joined.select(
            "offset", back.account_id.alias("a1"), src.account_id.alias("a2"), back.reason.alias("r1"),
            src.reason.alias("r2"), back.value.alias("v1"), src.value.alias("v2"),
            back.transaction_id.alias("i1"), src.transaction_id.alias("i2")).collect():
        assert (r.a1, r.r1, r.i1) == (r.a2, r.r2, r.i2), r
        assert r.v1 == r.v2, r
    assert back.count() == src.count()


def test_encode_balances_round_trip(spark, data_dir):
    d = os.path.join(data_dir, "odd")
    enc = topics.encode_balances(spark, d).selectExpr(
        "key", "value", "'b' as topic", "0 as partition", "0L as offset", "timestamp_millis(0) as timestamp")
    back = codec.decode_balances(enc).select("account_id", "current_balance", "last_update_timestamp",
                                             "last_transaction_update_id")
    src = spark.read.parquet(os.path.join(d, "opening_balances.parquet"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_ledger_record_round_trip(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    written = topics.write_ledger(spark, d)
    log = written.selectExpr("key", "value", "'l' as topic", "0 as partition", "seq as offset",
                             "timestamp_millis(0) as timestamp")
    back = codec.decode_ledger(log).selectExpr(
        "account_id", "offset as seq", "transaction_id", "transaction_type", "value", "status", "reason",
        "processed_timestamp", "current_balance", "last_update_timestamp", "last_transaction_update_id")
    # the wire format keeps only known types, so unknown ones decode as null
    ledger = _ledger(spark, d).withColumn(
        "transaction_type", F.expr("CASE WHEN transaction_type IN ('CREDIT', 'DEBIT') THEN transaction_type END"))
    assert back.exceptAll(ledger).count() == 0 and ledger.exceptAll(back).count() == 0


def test_keyed_log_schema_matches_tables(spark, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "sf0.001", "txn_log.parquet"))
    assert [f.name for f in log.schema.fields] == [f.name for f in KEYED_LOG.fields]
