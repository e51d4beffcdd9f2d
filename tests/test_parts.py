"""Tables of which a change rewrites only the parts it touches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from kontor.plans import settlement
from kontor.schemas import BALANCE, BALANCE_FIELDS
from kontor.sources.parts import BalanceTable, trim_log, write_log_by_day


def balances(spark, rows):
    return spark.createDataFrame(rows, "account_id string, cents long, last_update_timestamp long, last_transaction_update_id long"
                                 ).withColumn("current_balance", (F.col("cents") / 100).cast("decimal(18,2)")).select(*BALANCE_FIELDS)


def test_a_batch_of_one_account_rewrites_one_bucket(spark, scratch_dir):
    table = BalanceTable(spark, scratch_dir, buckets=8)
    assert table.read().schema == BALANCE and table.read().isEmpty()
    table.upsert(balances(spark, [(f"A{i}", i, i, None) for i in range(200)]), "1")
    before = table.parts()
    table.upsert(balances(spark, [("A7", -5, 9, 9)]), "2")
    changed = {p for p, folder in table.parts().items() if folder != before[p]}
    assert len(before) == 8 and len(changed) == 1 and table.versions() == ["1", "2"]
    found = {r.account_id: tuple(r)[2:] for r in table.read().collect()}
    assert len(found) == 200 and found["A7"] == (9, 9) and found["A8"] == (8, None)
    lookup = table.lookup(["A7", "A7", None, "unseen", "A3"])
    assert sorted(r.account_id for r in lookup.collect()) == ["A3", "A7"]
    assert 1 <= len({os.path.dirname(f) for f in lookup.inputFiles()}) <= 3


def test_lookup_in_the_merged_table_settles_nothing(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    merged = {r.account_id: r for r in settlement.merge_balances(spark, folder, scratch_dir).collect()}
    names = [*sorted(merged)[:3], "unseen"]
    found = settlement.balance_lookup(spark, folder, names, table_root=scratch_dir)
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
    assert {r.account_id: r for r in found.collect()} == {a: merged[a] for a in names[:3]}


def test_trimming_rewrites_only_the_day_of_the_cut(spark, data_dir, scratch_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.001/txn_log.parquet")
    table = write_log_by_day(log, scratch_dir)
    before, cut = table.parts(), dt.datetime(2026, 2, 3, 15, 30, tzinfo=dt.timezone.utc)
    trim_log(table, cut, "000001")
    after = table.parts()
    assert [p for p in after if after[p] != before[p]] == ["2026-02-03"]
    assert sorted(after) == sorted(p for p in before if p >= "2026-02-03")
    expected = log.filter(F.col("timestamp") >= F.lit(cut))
    assert expected.exceptAll(table.read()).isEmpty() and table.read().count() == expected.count()
