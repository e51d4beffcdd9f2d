"""Reports kept up to date by a settlement stream.

Every micro-batch writes its own share of a report: the counts, sums or latest rows of
the groups it touched, and nothing else. The report is all shares merged. A retried
batch replaces its share, so no row counts twice, and a batch costs as much as it
changes, however large the report has become.

Shares are merged in levels: ten of them into one, ten of those into the next larger one.
So each row is written again once per level, and a report of n batches is read from a
few shares per level.

With :func:`keep_report` a batch also writes the groups it changed, as they stand after
it: the running totals of the report. Where groups are named by a day, shares are sorted by
it, and a batch reads only the days it touched, however many the report holds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.times import utc_day, utc_hour_start
from kontor.operators.settle import status_of
from kontor.plans.settlement import latest_rows, net_flow_by_hour, outcome_counts_by_day
from kontor.schemas import COMPLETED, FAILED, REJECTED, SUM_TYPE
from kontor.sources.tables import is_committed, list_names, write_table

#: Shares of one level that are merged into one of the next.
FAN = 10
#: Days up to which a batch looks for its groups day by day; with more it reads whole shares.
DAYS = 1000

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Report:
    """What a batch of rows adds to a report, how shares are merged, and the columns that name a group.

    ``day`` is the one of them, if any, of which a batch holds few values and the report many.
    """

    add: Step
    merge: Step
    keys: tuple[str, ...]
    day: str | None = None

    def in_place(self, share: DataFrame) -> DataFrame:
        """Sort a share so that the rows of a day are read without the others."""
        return share.sortWithinPartitions(self.day) if self.day else share

    def near(self, shares: DataFrame, touched: DataFrame) -> DataFrame:
        """Leave out the days that no touched group has."""
        days = touched.select(self.day).distinct().limit(DAYS + 1).collect() if self.day else []
        return shares.filter(F.col(self.day).isin([d for d, in days])) if 0 < len(days) <= DAYS else shares


def _span(first: int, last: int) -> str:
    return f"batches={first:012d}-{last:012d}"


def _shares(spark: SparkSession, root: str, first: int = 0, last: int | None = None,
            below: int | None = None) -> list[str]:
    """Paths of the fewest finished shares for the batches from ``first`` to ``last``.

    With ``below``, only shares of fewer batches are taken.
    """
    spans = []
    for name in list_names(spark, root):
        if name.startswith("batches="):
            start, end = map(int, name.removeprefix("batches=").split("-"))
            if first <= start and (last is None or end <= last) and (below is None or end - start + 1 < below):
                spans.append((start, -end, name))
    chosen, covered = [], first - 1
    for start, end, name in sorted(spans):
        if start > covered and is_committed(spark, f"{root}/{name}"):
            chosen.append(f"{root}/{name}")
            covered = -end
    return chosen


def write_share(share: DataFrame, batch_id: int, root: str, merge: Step, fan: int = FAN) -> None:
    """Write a micro-batch's share, and merge the levels that it completes."""
    spark, root, size = share.sparkSession, root.rstrip("/"), fan
    write_table(share, f"{root}/{_span(batch_id, batch_id)}", replace=True)
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        parts = spark.read.parquet(*_shares(spark, root, first, batch_id, below=size))
        write_table(merge(parts), f"{root}/{_span(first, batch_id)}", replace=True)
        size *= fan


def read_shares(spark: SparkSession, root: str, merge: Step, upto: int | None = None) -> DataFrame:
    """All shares merged, or those up to a batch."""
    return merge(spark.read.parquet(*_shares(spark, root.rstrip("/"), last=upto)))


def keep_report(report: Report, rows: DataFrame, batch_id: int, root: str, fan: int = FAN) -> None:
    """Add a micro-batch's rows to a report and write the totals of the groups they touched."""
    spark = rows.sparkSession
    write_share(report.in_place(report.add(rows)), batch_id, f"{root}/shares",
                lambda shares: report.in_place(report.merge(shares)), fan)
    touched = spark.read.parquet(f"{root}/shares/{_span(batch_id, batch_id)}").select(*report.keys).distinct()
    totals = read_shares(spark, f"{root}/shares", lambda shares: report.merge(
        report.near(shares, touched).join(touched, list(report.keys), "left_semi")), upto=batch_id)
    write_table(totals, f"{root}/totals/batch={batch_id}", replace=True)


def read_totals(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The groups that a micro-batch changed, as they stood after it."""
    return spark.read.parquet(f"{root}/totals/batch={batch_id}")


def read_report(spark: SparkSession, root: str, report: Report) -> DataFrame:
    """The whole report as of the last micro-batch."""
    return read_shares(spark, f"{root}/shares", report.merge)


def _sums(keys: list[str], types: dict[str, str | None]) -> Step:
    """Merge shares by adding up their columns."""
    def merge(shares: DataFrame) -> DataFrame:
        return shares.groupBy(*keys).agg(*[(F.sum(c).cast(t) if t else F.sum(c)).alias(c) for c, t in types.items()])

    return merge


def _status_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def _coalesced(ledger: DataFrame) -> DataFrame:
    return latest_rows(ledger.withColumn("flush_day", utc_day("processed_timestamp")), ["account_id", "flush_day"])


STATUS_COUNTS = Report(_status_counts, _sums(["status"], {"n": None}), ("status",))
DAILY_OUTCOME_COUNTS = Report(outcome_counts_by_day, _sums(["day", "status"], {"n": None}), ("day", "status"))
HOURLY_NET_FLOW = Report(net_flow_by_hour, _sums(["hour"], {"n": None, "credits": SUM_TYPE, "debits": SUM_TYPE, "net": SUM_TYPE}),
                         ("hour",))
COALESCED_UPDATES = Report(_coalesced, lambda shares: latest_rows(shares, ["account_id", "flush_day"]),
                           ("account_id", "flush_day"), day="flush_day")

MONITORED = ["received", "quarantined", "opened", "completed", "rejected", "failed"]


def _monitored(batch: DataFrame) -> DataFrame:
    """Counts per UTC hour of a settled micro-batch, rows that could not be settled included."""
    good = F.col("cause").isNull()
    seen = {"received": F.lit(True), "quarantined": ~good, "opened": F.col("_opened")}
    seen |= {name: good & (status_of() == status)
             for name, status in (("completed", COMPLETED), ("rejected", REJECTED), ("failed", FAILED))}
    return batch.groupBy(utc_hour_start("record_ts").alias("hour")).agg(*[F.count_if(seen[c]).alias(c) for c in MONITORED])


SETTLEMENT_MONITOR = Report(_monitored, _sums(["hour"], dict.fromkeys(MONITORED)), ("hour",))

_PLACE = ["timestamp", "partition", "offset"]


def _last_decisions(rows: DataFrame) -> DataFrame:
    """Newest decision by record place for each account and day, and how many there were."""
    others = [c for c in rows.columns if c not in ("account_id", "flush_day", "settled")]
    return rows.groupBy("account_id", "flush_day").agg(
        F.max_by(F.struct(*others), F.struct(*_PLACE)).alias("_last"), F.sum("settled").alias("settled")).select(
        "account_id", "flush_day", "_last.*", "settled")


def _decided(ledger: DataFrame) -> DataFrame:
    return _last_decisions(ledger.withColumns({"flush_day": utc_day(F.unix_millis("timestamp")), "settled": F.lit(1).cast("long")}))


LATEST_RESULTS = Report(_decided, _last_decisions, ("account_id", "flush_day"), day="flush_day")
