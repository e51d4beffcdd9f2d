"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

A text is only hashed in full when another text shares its length and the hash of
its first characters. Which lengths and prefixes are shared is kept as a fixed
number of slots, small enough to broadcast at any corpus size. Two keys that fall
into one slot by chance cost a needless hash and never a wrong match. Texts stay
where they are read: only ids, lengths and hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.frames import join_groups, pin, retain, slot
from kontor.sources.tables import read_table

PREFIX_CHARS = 256


def without_blanks(text: str) -> Column:
    """The text without ASCII white space; null counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    for blank in " \n\t\r\x0b\x0c":
        body = F.replace(body, F.lit(blank), F.lit(""))
    return body


def _shared(slots: DataFrame) -> DataFrame:
    """Slots with two rows or more; never more than ``SLOTS`` rows, so they may be broadcast."""
    return F.broadcast(slots.groupBy("_slot").count().filter("count > 1").select("_slot", F.lit(True).alias("_hit")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Mapping[str, Column] | None = None) -> DataFrame:
    """Group texts that are equal once white space is deleted.

    Returns one row per input row: ``id_col``, ``keep_id`` (id of the row of its
    group that stays), ``group_size``, ``kept``, and the columns of ``carry``:
    expressions over ``_text`` and ``_body``, the text without white space, that
    are evaluated where the text is read. The row
    with the longest original text stays, then the one with the smallest id;
    null ids come last. Of rows that are repeated as a whole one stays. Null and
    empty texts are equal to each other. Other columns of ``docs`` are not read.
    An empty table gives an empty result.
    """
    carry = dict(carry or {})
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    bodies = texts.withColumn("_body", without_blanks("_text")).withColumns({
        "_length": F.length("_body"), "_opening": F.xxhash64(F.substring("_body", 1, PREFIX_CHARS))})
    sizes = pin(bodies.select("_length", "_opening"))
    lengths = _shared(sizes.select(slot("_length").alias("_slot")))
    prefixes = _shared(sizes.withColumn("_slot", slot("_length")).join(lengths, "_slot", "left_semi")
                       .select(slot("_length", "_opening").alias("_slot")))
    rows = pin(bodies.withColumn("_slot", slot("_length", "_opening")).join(prefixes, "_slot", "left")
               .select("_id", F.coalesce(F.length("_text"), F.lit(0)).alias("_chars"),
                       F.when(F.col("_hit"), F.unhex(F.sha2("_body", 256))).alias("_hash"),
                       F.monotonically_increasing_id().alias("_row"),
                       *[c.alias(f"_carry_{i}") for i, c in enumerate(carry.values())]))
    carried = [F.col(f"_carry_{i}").alias(name) for i, name in enumerate(carry)]
    alone = rows.filter("_hash is null").select(
        F.col("_id").alias(id_col), F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), *carried)
    rank = F.struct(-F.col("_chars"), F.col("_id").isNull(), F.col("_id"), F.col("_row"))
    hashed = rows.filter("_hash is not null")
    groups = hashed.groupBy("_hash").agg(F.min(rank).alias("_first"), F.count(F.lit(1)).alias("group_size"))
    grouped = join_groups(hashed, groups, "_hash", "_row").select(
        F.col("_id").alias(id_col), F.col("_first")["_id"].alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_first")["_row"]).alias("kept"), *carried)
    return alone.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of :func:`exact_duplicates`; same columns."""
    found = exact_duplicates(docs, id_col, text_col, {"_digest": F.sha2(F.col("_body"), 256)})
    return retain(docs, found.filter("kept"),
                  {id_col: F.col(id_col), "_digest": F.sha2(without_blanks(text_col), 256)})


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its text, and the text's SHA-256."""
    docs = read_table(spark, data_dir, "documents")
    return exact_duplicates(docs, carry={"text_sha256": F.sha2(F.col("_body"), 256)})
