"""Keyed logs on Kafka or on shared storage.

A keyed log has the columns of Spark's Kafka source: ``key``, ``value``,
``topic``, ``partition``, ``offset`` and ``timestamp``. On a cluster with the
Kafka connector the same jobs read and write topics (``format("kafka")``);
without it, a log is a parquet folder partitioned by ``partition``, written
in batches whose folder name is the batch id. Rewriting a batch replaces its
folder, so a retried write never adds copies.

Partitions follow the key's hash, so equal keys always share a partition and
one partition holds each account's records in order. Offsets are positions
within a partition, continuing after the offsets already in the log; they
are assigned with the range-split scan, so a busy partition does not end up
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.scan import exclusive_scan
from kontor.schemas import TOPIC_PARTITIONS
from kontor.sources.tables import committed_at, list_names


def partition_for(key: Column | str, partitions: int = TOPIC_PARTITIONS) -> Column:
    """Log partition of a key: a stable hash of its bytes modulo the partition count."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(partitions)).cast("int")


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` records with acknowledgement from all in-sync replicas.

    The idempotent producer makes broker-side retries safe; a retried Spark
    task may still resend its records (Kafka sinks are at-least-once).
    """
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .option("kafka.acks", "all")
     .option("kafka.enable.idempotence", "true")
     .save())


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read a whole topic from its earliest offset as a batch."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .option("endingOffsets", "latest").load())


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_offsets_per_trigger: int = 1_000_000) -> DataFrame:
    """Read a topic as a stream from its earliest offset.

    The per-trigger cap bounds each micro-batch, and with it the rows any one
    account holds in the stateful settlement step.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
            .option("failOnDataLoss", "true").load())


def _existing_batches(spark: SparkSession, root: str) -> list[str]:
    return [n for n in list_names(spark, root) if n.startswith("batch=")]


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    """Every committed record of a file log, or None for an empty log."""
    if not _existing_batches(spark, root):
        return None
    return spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")


def assign_offsets(records: DataFrame, order: Sequence[str], partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Give ``records`` (with a ``key``) the key's log partition and its position there.

    Positions follow ``order`` and start at 0 in every partition. Logs that
    share keys and order (such as the ledger and balance logs of one run)
    can share one numbering.
    """
    clash = {"partition", "offset", "topic", "timestamp"} & set(records.columns)
    if clash:
        raise ValueError(f"rename columns {sorted(clash)} before writing them to a log")
    placed = records.withColumn("partition", partition_for("key", partitions))
    return exclusive_scan(placed, "partition", list(order), {"offset": ("count", None)})


def append_numbered(numbered: DataFrame, root: str, batch_id: str, topic: str,
                    timestamp: Column | None = None) -> DataFrame:
    """Append records numbered by :func:`assign_offsets` as one batch of a file log.

    Offsets continue after those already in the log. Returns the batch as
    written (read back).
    """
    spark = numbered.sparkSession
    root = root.rstrip("/")
    # a batch that is written again keeps its place, so later ones do not count
    written = {b: committed_at(spark, f"{root}/{b}") for b in _existing_batches(spark, root)}
    own = written.pop(f"batch={batch_id}", None)
    prior = [b for b, at in written.items() if own is None or at is not None and at < own]
    if prior:
        old = spark.read.parquet(*[f"{root}/{b}" for b in prior])
        base = old.groupBy("partition").agg((F.max("offset") + 1).alias("_base"))
        # one row per log partition: a fixed, small number
        numbered = (numbered.join(F.broadcast(base), "partition", "left")
                    .withColumn("offset", F.col("offset") + F.coalesce("_base", F.lit(0)))
                    .drop("_base"))
    stamped = numbered.withColumn("topic", F.lit(topic)).withColumn(
        "timestamp", timestamp if timestamp is not None else F.current_timestamp())
    path = f"{root}/batch={batch_id}"
    (stamped.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
     .write.mode("overwrite").partitionBy("partition").parquet(path))
    return spark.read.option("basePath", path).parquet(path)


def write_log(records: DataFrame, root: str, batch_id: str, topic: str,
              order: Sequence[str], partitions: int = TOPIC_PARTITIONS,
              timestamp: Column | None = None) -> DataFrame:
    """Append ``records`` (``key``, ``value`` and the ``order`` columns) as one batch.

    Records get the key's partition and the next offsets of that partition
    in ``order``. Extra columns of ``records`` are stored alongside, as
    record headers would be. Returns the batch as written (read back).
    """
    return append_numbered(assign_offsets(records, order, partitions), root, batch_id, topic, timestamp)
