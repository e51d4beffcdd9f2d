"""Prepares a document corpus for training, stage by stage.

``STAGES`` names each stage and its function of (spark, docs, data_dir). A stage reads
what the one before it kept. ``run`` writes the result of each stage as a table in the
shared work folder and reads it again, so a lost executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.llm import exact, mixing, packing, quality, simhash
from kontor.session import new_work_dir
from kontor.sources.tables import read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that their nearest labelled neighbours vote down."""
    return quality.keep_good(spark, docs, data_dir)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with near-equal fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks."""
    return mixing.sample_to_weights(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the corpus's ``documents`` table; returns the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_table(stage(spark, docs, data_dir), new_work_dir(spark, name), replace=True))
    return docs
