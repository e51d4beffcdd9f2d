"""Accounts split over several tasks settle exactly as in one sequence."""

import random

import numpy as np
import pytest
from helpers import txn_frame
from pyspark.sql import Row
from pyspark.sql import functions as F

from kontor.operators.fold import fold_rows
from kontor.operators.settle import settle_rows
from kontor.operators.split import UNMARKED, Lane, state_after
from kontor.schemas import BALANCE_TYPE

STATE = ["account_id", "seq", "_outcome", "_bal", "_mark", "_upd"]


def rows(debits, seed):
    """Made-up transactions of one account with a third of all rows and of many small ones."""
    pick = random.Random(seed)
    out = []
    for seq in range(1500):
        account = "HOT" if pick.random() < 0.35 else f"A{pick.randrange(60):02d}"
        kind = pick.choices(["DEBIT", "CREDIT", "TRANSFER", None], [debits, 1, 0.05, 0.05])[0]
        value = pick.choice([pick.randrange(1, 30_000) / 100, 0.005, 12.345, -3.5, -0.015, 250])
        out.append((account, seq, kind, value, 1000 * seq - pick.choice([0, 0, 0, 5000, 90_000])))
    return out


@pytest.mark.parametrize("debits,with_opening", [(0.2, False), (0.9, False), (3.0, False), (0.6, True)])
def test_split_accounts_equal_one_sequence(spark, debits, with_opening):
    txns = txn_frame(spark, rows(debits, 7))
    opening = None
    if with_opening:
        stored = [("HOT", 500.25, 5, 700_000), ("A01", -3.0, 1, 1), ("A02", None, None, None), ("IDLE", 1.0, 1, 1)]
        opening = spark.createDataFrame(stored, "account_id string, current_balance double, last_update_timestamp long, "
                                                "last_transaction_update_id long").withColumn(
            "current_balance", F.col("current_balance").cast(BALANCE_TYPE))
    whole = settle_rows(txns, opening=opening)
    split = settle_rows(txns, opening=opening, large_account=5, num_partitions=9)
    tasks = split.filter("account_id = 'HOT'").select(F.spark_partition_id()).distinct().count()
    expected = sorted(tuple(r) for r in whole.select(*STATE).collect())
    assert sorted(tuple(r) for r in split.select(*STATE).collect()) == expected
    assert len(expected) == 1500 and tasks > 2


def test_lanes_foretell_the_end_of_every_start_within_their_bounds():
    pick = np.random.default_rng(3)
    held = 0
    for _ in range(300):
        n = int(pick.integers(1, 12))
        columns = [pick.integers(0, 3, n), pick.choice([5_000, 1_234_567, 40_000_000, -7_000], n),
                   1000 * np.arange(n) - pick.choice([0, 0, 5000], n), np.arange(n)]
        lane = Lane((10 ** 4, UNMARKED, 0))
        for part in (slice(0, n // 2), slice(n // 2, n)):
            lane.see(*[c[part] for c in columns])
        found = Row("certain", "start", "need", "below", "earliest", "balance", "mark", "updated")(
            False, lane.start, lane.need, lane.below, lane.earliest, *lane.state)
        for balance in pick.integers(-500, 30_000, 20).tolist():
            start = (balance, int(pick.choice([0, -6000, 9000])), 5)
            end = state_after([found], start)
            held += end is not None
            assert end in (None, fold_rows(*[c.tolist() for c in columns], start)[4])
    assert held > 500


def test_ranges_full_of_refusals_are_read_a_fixed_number_of_times(spark):
    """Twice the ranges may cost twice the tasks, although each is folded again after the one before."""
    context, tasks = spark.sparkContext, []
    for parts in (6, 12):
        txns = txn_frame(spark, [("HOT", i, *(("DEBIT", 90 + i % 7) if i % 3 else ("CREDIT", 100)), i) for i in range(200 * parts)])
        group = f"refusals-{parts}"
        context.setJobGroup(group, group)
        settled = settle_rows(txns, large_account=5, num_partitions=parts)
        tracker = context.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
        tasks.append(sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info))
        context.setJobGroup("other", "other")
        expected = fold_rows(*zip(*[((2, 1)[i % 3 == 0], (90 + i % 7 if i % 3 else 100) * 10 ** 6, i, i + 1)
                                    for i in range(200 * parts)]), (0, 0, 0))
        assert [r._bal for r in settled.orderBy("seq").collect()] == expected[1]
        assert expected[0].count(3) > 50 * parts
    assert tasks[1] < 2.3 * tasks[0]


@pytest.mark.parametrize("ways", [{}, {"large_account": 5, "num_partitions": 9}], ids=["whole", "split"])
def test_few_rows_are_returned_where_only_the_latest_count(spark, ways):
    txns = txn_frame(spark, rows(0.9, 7))
    expected = {}
    for row in sorted(settle_rows(txns).select(*STATE).collect(), key=lambda r: r.seq):
        expected[row.account_id] = row
    found = settle_rows(txns, latest_per=["account_id"], **ways).select(*STATE).collect()
    latest = {r.account_id: r for r in sorted(found, key=lambda r: r.seq)}
    assert latest == expected and len(found) <= len(expected) + 9
