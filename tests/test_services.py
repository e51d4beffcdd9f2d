"""Standing services over the raw log: monitoring, daily results and drift, against batch runs."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from brute import settle
from pyspark.sql import functions as F

from kontor.plans import topics
from kontor.streaming import logs, replay
from kontor.streaming import settle as stream


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def ledger(spark, folder):
    """The batch run's rows with the time of their record."""
    times = spark.read.parquet(f"{folder}/txn_log.parquet").select("partition", "offset", "timestamp")
    return topics.settle_topic(spark, folder).join(times, ["partition", "offset"]).collect()


def place(row):
    return row.timestamp, row.partition, row.offset


def test_monitor_counts_every_record(spark, folder, ledger):
    found = {r.hour: r.asDict() for r in replay.settlement_monitor(spark, folder).collect()}
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    records = [r.timestamp for r in spark.read.parquet(f"{folder}/txn_log.parquet").collect()]
    assert sorted(found) == [hour(min(records)) + dt.timedelta(hours=i) for i in range(len(found))]
    assert max(found) == hour(max(records))
    first = {}
    for row in sorted(ledger, key=place):
        first.setdefault(row.account_id, hour(row.timestamp))
    received, opened = Counter(map(hour, records)), Counter(first.values())
    decided = Counter((hour(r.timestamp), r.status.lower()) for r in ledger)
    for at, row in found.items():
        assert (row["received"], row["opened"]) == (received[at], opened[at])
        assert all(row[s] == decided[at, s] for s in ("completed", "rejected", "failed"))
        assert row["received"] == row["quarantined"] + row["completed"] + row["rejected"] + row["failed"]


def test_latest_results_are_published_once_a_day(spark, folder, ledger):
    expected, settled = {}, Counter()
    for row in sorted(ledger, key=place):
        key = row.account_id, row.timestamp.date()
        expected[key] = row
        settled[key] += 1
    found = replay.latest_result_service(spark, folder).collect()
    assert len(found) == len(expected)
    for row in found:
        key = row.account_id, row.flush_day
        assert row.settled == settled[key]
        assert all(row[c] == expected[key][c] for c in row.__fields__ if c not in ("flush_day", "settled"))


def test_records_of_a_flushed_day_publish_it_again(spark, scratch_dir):
    """Made-up records; the third slice brings one for a day that is over."""
    day = 86_400_000_000
    payload = '{"account_id":"%s","transaction_id":"T","transaction_type":"CREDIT","value":%d,"processed_timestamp":7}'
    for number, rows in enumerate([[("A", 1, 0), ("B", 2, 5)], [("A", 4, day)], [("A", 8, 9)]]):
        (spark.createDataFrame([(payload % (a, v), 10 * number + i, t) for i, (a, v, t) in enumerate(rows)], "v string, offset long, t long")
         .selectExpr("cast('k' as binary) as key", "cast(v as binary) as value", "'t' as topic", "0 as partition", "offset",
                     "timestamp_micros(t) as timestamp").write.parquet(f"{scratch_dir}/in/slice{number}"))
        schema = spark.read.parquet(f"{scratch_dir}/in/slice0").schema
        logs.publish_latest(spark.readStream.schema(schema).parquet(f"{scratch_dir}/in/slice*"), f"{scratch_dir}/checkpoint", scratch_dir)
    logs.publish_rest(spark, scratch_dir)
    published = [sorted((r.account_id, str(r.flush_day), float(r.current_balance), r.settled)
                        for r in spark.read.parquet(f"{scratch_dir}/published/{name}/results").collect())
                 for name in ("batch=000000000000", "batch=000000000001", "batch=000000000002", "end")]
    assert published == [[], [("A", "1970-01-01", 1.0, 1), ("B", "1970-01-01", 2.0, 1)], [("A", "1970-01-01", 13.0, 2)],
                         [("A", "1970-01-02", 5.0, 1)]]
    keyed = spark.read.parquet(f"{scratch_dir}/published/end/decisions").select(F.col("value").cast("string")).first()[0]
    assert '"value":4' in keyed and "balance" not in keyed


def test_drift_names_the_first_record_that_parts_the_runs(spark, folder, ledger):
    rows = [r.asDict() for r in topics.decoded_transactions(spark, folder).filter("cause is null").collect()]
    for i, row in enumerate(sorted(rows, key=lambda r: (r["timestamp"].date(), r["partition"], r["offset"]))):
        row["seq"] = i
    streamed, _ = settle(rows)
    balance = {(r["partition"], r["offset"]): streamed[r["seq"]][1] for r in rows}
    order = {(r["partition"], r["offset"]): r["seq"] for r in rows}
    accounts = defaultdict(list)
    for row in sorted(ledger, key=place):
        accounts[row.account_id].append(row)
    found = {r.account_id: r for r in replay.settlement_drift(spark, folder).collect()}
    assert set(found) == set(accounts) and any(r.parted for r in found.values())
    for account, records in accounts.items():
        parted = [r for r in records if r.current_balance != balance[r.partition, r.offset]]
        last = max(((r.partition, r.offset) for r in records), key=order.get)
        row = found[account]
        assert (row.batch_balance, row.stream_balance, row.parted) == (records[-1].current_balance, balance[last], len(parted))
        first = parted[0] if parted else None
        assert row[4:] == ((first.partition, first.offset, first.current_balance, balance[first.partition, first.offset])
                           if first else (None,) * 4)


def test_drift_takes_quiet_days_together(spark, scratch_dir, monkeypatch):
    """Made-up records, one a day for each of two accounts: the stream stops once, not after every day."""
    payload = '{"account_id":"%s","transaction_id":"T","transaction_type":"CREDIT","value":1,"processed_timestamp":7}'
    (spark.createDataFrame([(payload % a, day, p, day * 86_400_000_000) for day in range(12) for p, a in enumerate("AB")],
                           "v string, offset long, partition int, t long")
     .selectExpr("cast('k' as binary) as key", "cast(v as binary) as value", "'t' as topic", "partition", "offset",
                 "timestamp_micros(t) as timestamp").write.parquet(f"{scratch_dir}/txn_log.parquet"))
    runs, run_stream = [], stream.run_stream
    monkeypatch.setattr(stream, "run_stream", lambda *args: runs.append(run_stream(*args)))
    found = replay.settlement_drift(spark, scratch_dir).collect()
    assert sorted((r.account_id, r.batch_balance, r.stream_balance, r.parted) for r in found) == [("A", 12, 12, 0), ("B", 12, 12, 0)]
    assert len(runs) == 2
