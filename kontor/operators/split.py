"""Settlement of accounts that are too large for one task.

Whether a transaction is accepted depends on the accepted ones before it, so an
account is one sequence. What can be split is everything around the fold: rows are
dealt by range over (account, order), and each range is sorted, folded and written by
a task of its own. A range only misses the state that the earlier ones leave to its
first account.

That state is found without folding range after range in most cases. All ranges are
first folded side by side, from several assumed start balances. For each of these
:class:`Lane` objects tells between which start balances the decisions stay the same,
and how the balance moved. Where the true start lies between them, the end state
follows by addition. A range in which debits were refused or accepted by a narrow
margin may fit none of the lanes. It alone is then read and folded again from its true
start, before the next one is looked at. So every row is read three times at most, and
what passes through Spark's driver is a few numbers per range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kontor.operators.fold import fold_arrays
from kontor.schemas import OUTCOME_CREDIT, OUTCOME_DEBIT, OUTCOME_INSUFFICIENT
from kontor.session import checkpoint_root, new_work_dir
from kontor.sources.tables import estimated_bytes, write_table

State = tuple[int, int, int]

#: Assumed start balances in cents. The last covers any debit, yet is far from the limits of 64 bits.
LANES = (10 ** 6, 10 ** 9, 10 ** 12, 4 * 10 ** 14)
UNMARKED = -(1 << 62)
#: The column that numbers the ranges.
PART = "_part"
#: A stored transaction takes more bytes than this.
ROW_BYTES = 8
_CENT = 10_000

SUMMARY = ("part int, first_key string, last_key string, certain boolean, start long, need long, below long, "
           "earliest long, balance long, mark long, updated long")


class Lane:
    """Folds the first account of a range from an assumed start.

    Decisions and rounding are the same for every start balance from ``need`` to under
    ``below``, if the start mark is not after ``earliest``, the time of the first
    accepted transaction.
    """

    def __init__(self, state: State):
        self.start, self.state = state[0], state
        self.need, self.below, self.earliest = UNMARKED, -UNMARKED, None

    def see(self, types: np.ndarray, values: np.ndarray, stamps: np.ndarray, clocks: np.ndarray) -> None:
        """Take in the account's next rows."""
        if not len(types):
            return
        start = self.state[0]
        outcome, balance, _, _, self.state = fold_arrays(types, values, stamps, clocks, self.state)
        # by how much the balance before each row falls short of covering it
        lacking = -(-values // _CENT) - np.append(start, balance[:-1])
        debit, credit, refused = (outcome == o for o in (OUTCOME_DEBIT, OUTCOME_CREDIT, OUTCOME_INSUFFICIENT))
        if refused.any():
            self.below = min(self.below, self.start + int(lacking[refused].min()))
        accepted = debit | credit
        if accepted.any():
            # below zero, half cents round the other way
            least = np.append(lacking[debit], 1 - balance[credit])
            self.need = max(self.need, self.start + int(least.max()))
            if self.earliest is None:
                self.earliest = int(stamps[np.argmax(accepted)])


def state_after(lanes: list[Row], start: State) -> State | None:
    """The last account's state after a range, or None if ``start`` fits none of its lanes."""
    for lane in lanes:
        if lane.certain:
            return lane.balance, lane.mark, lane.updated
        if lane.need <= start[0] < lane.below:
            if lane.earliest is None:
                return start
            if start[1] <= lane.earliest:
                return start[0] + lane.balance - lane.start, lane.mark, lane.updated
    return None


def large_accounts(rows: DataFrame, key: str, limit: int) -> DataFrame | None:
    """The accounts with more than ``limit`` rows as a small stored table, or None without any.

    Input too small to hold such an account is not counted.
    """
    if estimated_bytes(rows) < limit * ROW_BYTES:
        return None
    found = rows.groupBy(key).count().filter(F.col("count") > limit).select(key)
    table = rows.sparkSession.read.parquet(write_table(found, new_work_dir(rows.sparkSession, "large_accounts")))
    return None if table.isEmpty() else table


def settle_ranges(rows: DataFrame, key: str, order: Sequence[Column], summarise: Callable, fold: Callable, schema,
                  num_partitions: int | None = None) -> DataFrame:
    """Fold rows that are dealt by range over (``key``, ``order``).

    Both functions make one for ``mapInArrow``. ``summarise(state)`` gives the ``SUMMARY`` of
    a range, by lanes or from a known state; ``fold(starts)`` settles the rows, where
    ``starts`` maps a range's number to the state of its first account.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    dealt = (rows.repartitionByRange(num_partitions, key, *order) if num_partitions
             else rows.repartitionByRange(key, *order))
    # fixed, so that ranges keep their numbers and rows
    dealt = (dealt.sortWithinPartitions(key, *order).withColumn(PART, F.spark_partition_id())
             .checkpoint(eager=True))

    def fold_again(part: int, start: State) -> State:
        # a job over this one partition; a filter would read all of them
        (row,) = spark.sparkContext.runJob(dealt.mapInArrow(summarise(start), SUMMARY).rdd, list, [part])
        return row.balance, row.mark, row.updated

    starts: dict[int, State] = {}
    last_key, state = None, (0, 0, 0)
    for part, found in groupby(sorted(dealt.mapInArrow(summarise(None), SUMMARY).collect(), key=lambda r: r.part),
                               key=lambda r: r.part):
        lanes = list(found)
        if lanes[0].first_key == last_key:
            starts[part] = state
        else:
            state = (0, 0, 0)
        state = state_after(lanes, state) or fold_again(part, state)
        last_key = lanes[0].last_key
    return dealt.mapInArrow(fold(starts), schema)
