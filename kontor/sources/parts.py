"""Tables in parts, of which a change replaces only those that it touches.

Each part is a folder of its own. A version of the table is a small table that names the
current folder of every part. Committing that one makes a change visible, all of it at
once; until then readers see the version before. Folders that no version names any more
are left for whoever looks after the storage.

:class:`BalanceTable` keeps balances in buckets of accounts, with Bloom filters on the
account, so that a lookup reads one bucket and skips files without the account. A log in
parts by day is trimmed by :func:`trim_log` without rewriting more than one day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.times import utc_day
from kontor.schemas import BALANCE, BALANCE_FIELDS
from kontor.session import checkpoint_root
from kontor.sources.tables import commit_version, committed_versions, list_names, read_latest_version

#: Parts of a balance table. A batch of few accounts rewrites as many parts at most.
BUCKETS = 16


class PartedTable:
    """A table below ``root`` whose rows belong to named parts.

    One object changes a table at a time; it remembers the version that it wrote last.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._written: dict[str, str] | None = None

    def versions(self) -> list[str]:
        """Names of the committed versions, oldest first."""
        return [v.removeprefix("v=") for v in committed_versions(self.spark, self.root)]

    def parts(self) -> dict[str, str]:
        """The folder of each part in the newest version. There are as many as buckets or days."""
        if self._written is None:
            newest = read_latest_version(self.spark, self.root)
            self._written = {} if newest is None else {r.part: r.folder for r in newest.collect()}
        return self._written

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of the newest version, or of some of its parts."""
        found = self.parts()
        folders = [found[p] for p in sorted(found) if parts is None or p in set(parts)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/data/{f}" for f in folders])

    def replace(self, rows: DataFrame, part: Column, version: str, drop: Iterable[str] = (),
                options: Mapping[str, str] | None = None) -> None:
        """Commit a version in which the parts of ``rows`` hold these rows, and the parts in ``drop`` are gone."""
        written = f"{self.root}/data/{version}"
        (rows.select(*self.schema.names).withColumn("part", part.cast("string")).hint("rebalance", "part")
         .write.mode("overwrite").options(**options or {}).partitionBy("part").parquet(written))
        new = [n.removeprefix("part=") for n in list_names(self.spark, written) if n.startswith("part=")]
        kept = {p: f for p, f in self.parts().items() if p not in set(drop)} | {p: f"{version}/part={p}" for p in new}
        commit_version(self.spark.createDataFrame(sorted(kept.items()), "part string, folder string").coalesce(1), self.root, version)
        self._written = kept


class BalanceTable(PartedTable):
    """Balances by account, one row each."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        super().__init__(spark, root, BALANCE)
        self.buckets = buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("account_id"), F.lit(self.buckets)).cast("string")

    def _of(self, accounts: DataFrame) -> set[str]:
        """The buckets in which some accounts lie."""
        return set(accounts.select(F.collect_set(self._bucket())).first()[0])

    def near(self, accounts: DataFrame) -> DataFrame:
        """The buckets of these accounts, in which others lie too."""
        return self.read(self._of(accounts))

    def lookup(self, accounts: Sequence[str | None]) -> DataFrame:
        """The rows of the listed accounts; those never seen give none."""
        wanted = sorted({a for a in accounts if a is not None})
        listed = self.spark.createDataFrame([(a,) for a in wanted], "account_id string")
        return self.near(listed).filter(F.col("account_id").isin(wanted))

    def upsert(self, changes: DataFrame, version: str) -> None:
        """Commit new states, one row per account; only their buckets are written again."""
        checkpoint_root(self.spark)
        changes = changes.checkpoint()
        touched = self.near(changes)
        kept = touched.join(changes.select("account_id"), "account_id", "left_anti")
        self.replace(changes.select(*BALANCE_FIELDS).unionByName(kept), self._bucket(), version, options={
            "parquet.bloom.filter.enabled#account_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"})


def write_log_by_day(log: DataFrame, root: str, version: str = "000000") -> PartedTable:
    """Store a keyed log with a part for every UTC day of its record time."""
    table = PartedTable(log.sparkSession, root, log.schema)
    table.replace(log, utc_day(F.unix_millis("timestamp")), version)
    return table


def trim_log(table: PartedTable, cut: dt.datetime, version: str) -> None:
    """Drop the records before ``cut``: earlier days as a whole, and those of that day by rewriting it."""
    day = cut.astimezone(dt.timezone.utc).date().isoformat()
    rest = table.read([day]).filter(F.col("timestamp") >= F.lit(cut))
    table.replace(rest, F.lit(day), version, drop=[p for p in table.parts() if p <= day])
