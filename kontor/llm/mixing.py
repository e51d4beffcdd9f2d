"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size says how many copies of each of its documents
the mix expects. The whole part is certain: every document is copied that often. The
rest is an inclusion probability. Each document draws a random number from its id,
and the odds of that number divided by the odds of inclusion give its place. The
first places fill what is left of the target. The result is a sample of fixed size
whose inclusion probabilities may differ between sources and between documents.

Where the next document in order is larger than the room left, the smaller ones
behind it fill the rest, so small sources with a few long documents meet their
targets too. All that the documents need to know is a few cuts per source, so texts
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.frames import pin, running_total
from kontor.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
#: How often the room that is left is offered to documents that still fit.
FILLS = 4
#: Up to this many sources, what is known of them is broadcast; more are joined by key.
BROADCAST_SOURCES = 100_000


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    The weights go round over the sources by code point, null last. All targets
    together are ``share`` times all sizes. No target exceeds ``max_copies`` times
    its source's size; what that cuts off goes to the others by weight. In order of
    size per weight, the sources that are cut come first, which makes the level of
    the others the largest that any number of cut sources leaves.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                           (turn % len(weights) + 1).cast("int")))
                .withColumn("_most", F.col("source_size") * float(max_copies)))
    by_level = everything.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    cut = F.coalesce(F.sum("_most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * float(share)
    return (weighted.withColumn("_level", (budget - cut) / open_weight)
            .withColumn("target", F.least("_most", F.max("_level").over(everything) * F.col("_weight")))
            .drop("_weight", "_most", "_level"))


def _joined(docs: DataFrame, sources: DataFrame) -> DataFrame:
    few = sources.count() <= BROADCAST_SOURCES
    return docs.join(F.broadcast(sources) if few else sources, docs["_source"].eqNullSafe(sources["source"]))


def _place(seed: int) -> Column:
    """Place of a document in its source: odds of a random number over odds of inclusion."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id"), 11).cast("double") + 0.5) / float(1 << 53)
    chance = F.least(F.col("_chance") * F.col("_preference") / F.col("_usual"), F.lit(1.0))
    odds = drawn / (1 - drawn) * (1 - chance) / F.when(chance > 0, chance)
    return F.struct(F.coalesce(odds, F.lit(float("inf"))).alias("odds"), F.xxhash64("_id").alias("tie"))


def _chosen() -> Column:
    """Whether a document is in the sampled part: one of its source's cuts lets it in."""
    return F.exists("_cuts", lambda c: (F.col("_size") <= c["room"]) & (F.col("_place") <= c["last"]))


def _decided(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
             preference: Column | None = None, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` as the struct ``_doc``, and :func:`mix`'s columns."""
    size = word_count("text") if size is None else F.coalesce(size, F.lit(0)).cast("long")
    liking = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(0.0))
    measured = docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
                           size.alias("_size"), liking.alias("_preference"))
    light = pin(measured.drop("_doc"))
    sizes = light.groupBy(F.col("_source").alias("source")).agg(
        F.sum("_size").alias("source_size"), F.sum(F.col("_size") * F.col("_preference")).alias("_liked"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = pin(source_targets(sizes, weights, share, max_copies)
                  .withColumn("_whole", F.floor(copies + 1e-9))
                  .withColumn("_chance", F.greatest(copies - F.col("_whole"), F.lit(0.0)))
                  .withColumn("_room", F.greatest(F.col("target") - F.col("_whole") * F.col("source_size"), F.lit(0.0)))
                  .withColumn("_usual", F.when(F.col("_liked") > 0, F.col("_liked") / F.col("source_size")).otherwise(1.0))
                  .withColumn("_number", F.monotonically_increasing_id())
                  .withColumn("_cuts", F.expr("cast(array() as array<struct<room: double, "
                                              "last: struct<odds: double, tie: bigint>>>)")))
    for _ in range(FILLS):
        pool = (_joined(light, sources).withColumn("_place", _place(seed))
                .filter((F.col("_size") > 0) & (F.col("_size") <= F.col("_room")) & ~_chosen())
                .groupBy("_number", "_place").agg(F.sum("_size").alias("_words"), F.first("_room").alias("_room")))
        filled = running_total(pool, "_number", ["_place"], "_words", "_before")
        last = (filled.filter(F.col("_before") + F.col("_words") <= F.col("_room")).groupBy("_number")
                .agg(F.max("_place").alias("_last"), F.sum("_words").alias("_used")))
        cut = F.array(F.struct(F.col("_room").alias("room"), F.col("_last").alias("last")))
        sources = pin(sources.join(last, "_number", "left")
                      .withColumn("_cuts", F.when(F.col("_last").isNull(), F.col("_cuts"))
                                  .otherwise(F.concat("_cuts", cut)))
                      .withColumn("_room", F.col("_room") - F.coalesce("_used", F.lit(0)))
                      .drop("_last", "_used"))
    return _joined(measured, sources).withColumn("_place", _place(seed)).select(
        "_doc", F.col("_size").alias("size"), "source_size", "target",
        (F.col("_whole") + _chosen().cast("long")).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """Add to every row of ``docs`` how often the mix takes it.

    Options are ``id_col``, ``source_col``, ``size``, ``preference``, ``weights``,
    ``share`` and ``max_copies`` (see :func:`source_targets`), and the draws' ``seed``.

    ``size`` defaults to the words of ``text``. ``preference``, a positive number,
    makes a document's inclusion probability larger or smaller than usual in its
    source. The columns ``size``, ``source_size``, ``target`` (of the source) and
    ``copies`` follow under the name ``mix``, a struct, so they clash with nothing.
    Null sources form one source. A null size or preference counts as 0. Rows that
    repeat an id share its draw. Reruns agree. An empty table stays empty.
    """
    return _decided(docs, **options).select("_doc.*", F.struct("size", "source_size", "target", "copies").alias("mix"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    docs = pin(read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("words")))
    mixed = mix(docs, size=F.col("words"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies")


def sample_to_weights(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken; same columns."""
    return (_decided(docs).filter("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("_doc.*"))
