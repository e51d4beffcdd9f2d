"""Reading input tables and committing output tables.

Output tables are versioned folders below a table root. A version counts as
committed once Spark's job commit has written its ``_SUCCESS`` marker, so a
reader sees either the old or the new table, never a half-written one. That
is how the balance table is replaced in one commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace: bool = False) -> str:
    """Write ``df`` as parquet at ``path`` and return the path.

    An existing folder is an error unless ``replace`` is set. Jobs set it
    only for folders whose names they own (a batch, a day, a version), where
    a retry must rebuild the same output.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of a plan's size, from file sizes; very large where it knows nothing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _fs(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def hand_over(spark: SparkSession, path: str, new_path: str, first: int | None = None) -> None:
    """Rename a finished folder into another one, where readers find it complete.

    With ``first``, a time in epoch seconds, its files are dated one second apart from then
    on, in the order of their names.
    """
    fs, jpath = _fs(spark, path)
    if first is not None:
        for i, name in enumerate(list_names(spark, path)):
            fs.setTimes(_fs(spark, f"{path}/{name}")[1], (first + i) * 1000, -1)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(jpath, target):
        raise OSError(f"could not rename {path} to {new_path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a finished write (Spark's ``_SUCCESS`` marker)."""
    fs, jpath = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(jpath))


def committed_at(spark: SparkSession, path: str) -> int | None:
    """When a table folder's write was finished (epoch ms), or None if it was not."""
    if not is_committed(spark, path):
        return None
    fs, jpath = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return int(fs.getFileStatus(jpath).getModificationTime())


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folder names below ``root``, oldest first."""
    names = [n for n in list_names(spark, root) if n.startswith("v=")]
    return [n for n in names if is_committed(spark, f"{root.rstrip('/')}/{n}")]


def commit_version(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``."""
    return write_table(df, f"{root.rstrip('/')}/v={version}", replace=True)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of the table at ``root``, or None."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{versions[-1]}")
