"""How the sources of a corpus differ in their words, by sorting pointers to word starts.

A shard of documents is one UTF-8 buffer. An array of pointers to the starts of its
words is sorted by the words they point to: by the first eight bytes of each, then,
within runs that agree so far, by the next eight, until every word has ended (multikey
quicksort with eight bytes as one key). Equal words then stand together, and every run
tells how often a word occurs in each source and in how many documents. Spark adds up
the runs of all shards.

A source's share of a word, smoothed and in billionths, is compared with the share in
its whole language and in every other source. All sums are whole numbers, so results
don't depend on how documents are dealt.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.frames import pin, store
from kontor.sources.tables import read_table

#: Documents of a language that a word must occur in.
MIN_DOCUMENTS = 30
#: Words reported for each source.
TOP_WORDS = 50
#: Added to every count, so that words a source lacks have a share too.
SMOOTHING = 5
BILLION = 1_000_000_000
#: Sources compared with all others in one pass over the words. Bounds a task's memory.
SOURCE_BLOCK = 512

COUNTED = "lang string, source string, term binary, n long, docs long"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Words consist of ASCII letters and characters beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[ord("a"):ord("z") + 1] = _IN_WORD[128:] = True
#: Keeps the first 0 to 8 bytes of a big-endian number.
_KEEP = np.array([0] + [(1 << 64) - (1 << (64 - 8 * n)) for n in range(1, 9)], np.uint64)


def word_pointers(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every word in lower-case bytes; no word crosses one of ``edges``."""
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends - starts


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the pointers by their words; returns the order and a number per distinct word, along that order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    slices = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def keys(which: np.ndarray, depth: int) -> np.ndarray:
        return slices[starts[which] + depth].astype(np.uint64) & _KEEP[np.clip(lengths[which] - depth, 0, 8)]

    order = np.argsort(keys(np.arange(len(starts)), 0))
    first = keys(order, 0)
    new = np.ones(len(order), bool)
    new[1:] = first[1:] != first[:-1]
    places, depth = np.arange(len(order)), 8
    while True:
        # a run of words that agree so far goes on if one of them is longer
        run = np.cumsum(new)[places]
        heads = np.flatnonzero(np.diff(run, prepend=0))
        longer = np.maximum.reduceat(lengths[order[places]], heads) > depth if len(heads) else np.zeros(0, bool)
        places = places[np.repeat(longer, np.diff(np.append(heads, len(places))))]
        if not len(places):
            return order, np.cumsum(new) - 1
        run, key = np.cumsum(new)[places], keys(order[places], depth)
        inner = np.lexsort((key, run))
        order[places] = order[places][inner]
        run, key = run[inner], key[inner]
        new[places[1:]] |= (run[1:] != run[:-1]) | (key[1:] != key[:-1])
        depth += 8


def shard_counts(texts: pa.Array, groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a shard, and by word and group: which word, which group, occurrences, documents."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    base, end = int(offsets[0]), int(offsets[-1])
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[base:end]] if end > base else np.zeros(0, np.uint8)
    edges = offsets - base
    starts, lengths = word_pointers(data, edges)
    order, word = sort_pointers(data, starts, lengths)
    doc = np.searchsorted(edges, starts[order], side="right") - 1
    docs, sources = len(texts), int(groups.max(initial=0)) + 1
    # words, groups and documents of a shard are few enough for one 64-bit number
    packed = np.sort((word * sources + groups[doc]) * docs + doc)
    new_doc = np.concatenate([[True], packed[1:] != packed[:-1]])[:len(packed)]
    pair = packed // max(docs, 1)
    first = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]])[:len(packed)])
    n = np.diff(np.append(first, len(packed)))
    in_docs = np.add.reduceat(new_doc.astype(np.int64), first) if len(first) else n
    heads = order[np.flatnonzero(np.diff(word, prepend=-1))]
    whole = data.tobytes()
    terms = [whole[s:s + m] for s, m in zip(starts[heads].tolist(), lengths[heads].tolist())]
    return terms, pair[first] // sources, pair[first] % sources, n, in_docs


def _count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, *named in (batch.columns for batch in batches if batch.num_rows):
        lang, source = (column.dictionary_encode() for column in named)
        sources = len(source.dictionary)
        groups = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
        terms, word, group, n, docs = shard_counts(texts, groups)
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(group // sources)), source.dictionary.take(pa.array(group % sources)),
             pa.array(terms, pa.binary()).take(pa.array(word)), pa.array(n), pa.array(docs)],
            names=["lang", "source", "term", "n", "docs"])


def share(counts: np.ndarray, total: int | np.ndarray) -> np.ndarray:
    """1 + the whole billionths that ``counts`` are of ``total``, by long division within 64 bits."""
    quotient, rest = np.divmod(counts, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digit
    return quotient + 1


@dataclass
class Language:
    """The sources of one language and what their words are divided by."""

    sources: list[str]
    totals: np.ndarray


def _distances(languages: dict[str, Language], first: int):
    """Sums over words of the distance between the shares of two sources, for a block of sources against all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros((len(v.sources[first:first + SOURCE_BLOCK]), len(v.sources)), np.int64)
                for k, v in languages.items()}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                found, own = batch.column(1).filter(pc.equal(batch.column(0), lang)), languages[lang]
                rows = max(1, (1 << 22) // len(own.sources))
                for part in (found.slice(i, rows) for i in range(0, len(found), rows)):
                    counts = np.zeros((len(part), len(own.sources)), np.int64)
                    flat = part.flatten()
                    place = pc.index_in(flat.field(0), pa.array(own.sources, pa.string())).to_numpy()
                    counts[pc.list_parent_indices(part).to_numpy(), place] = flat.field(1).to_numpy()
                    shares = share(counts + SMOOTHING, own.totals)
                    for i in range(len(sums[lang])):
                        sums[lang][i] += np.abs(shares - shares[:, first + i, None]).sum(axis=0)
        for lang, found in sums.items():
            names = pa.array(languages[lang].sources, pa.string())
            one, other = (pa.array(x.ravel()) for x in np.indices(found.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * found.size, pa.string()), names.slice(first).take(one), names.take(other),
                 pa.array(found.ravel())], names=["lang", "source", "item", "value"])

    return run


def _share(n: str, total: str) -> Column:
    """:func:`share` as a column."""
    return F.expr(f"1 + (CAST({n} + {SMOOTHING} AS DECIMAL(38, 0)) * {BILLION}) div {total}")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_words: int = TOP_WORDS) -> DataFrame:
    """Compare the word shares of every source with those of its language and of the language's other sources.

    Reads the string columns ``text``, ``lang`` and ``source``; null counts as ''. Words are
    runs of ASCII letters and characters beyond ASCII, A to Z in lower case. Those in at
    least ``min_documents`` documents of a language are compared. Returns lang, source, part,
    item, value and rank. In part 'pair', item is another source of the language and value
    the sum over all words of the distance between the two shares. In part 'term', item is
    a word that the source uses more than its language does and value by how much, for the
    ``top_words`` first ones. Ranks go by falling value, then by item.

    Repeated rows count as documents of their own. A source without words is compared like
    others. An empty table gives an empty result. Spark's driver holds the list of sources,
    which is small beside a result with a row for every two of them.
    """
    clean = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = store(clean.select(F.col("text").cast("binary"), "lang", "source").mapInArrow(_count_shards, COUNTED)
                   .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "words")
    kept = store(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("found"))
        .filter(F.col("docs") >= min_documents).select("lang", "term", "n", "found"), "kept_words")
    by_source = kept.select("lang", "term", F.col("n").alias("_all"), F.inline("found"))
    words = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("_words"), F.sum("n").alias("_all"))
    sizes = by_source.groupBy("lang", "source").agg(F.sum("n").alias("_n"))
    smoothing, zero = F.lit(SMOOTHING) * F.coalesce("_words", F.lit(0)), F.lit(0)
    groups = pin(clean.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
                 .join(words, "lang", "left")
                 .select("lang", "source", (F.coalesce("_n", zero) + smoothing).alias("_total"),
                         (F.coalesce("_all", zero) + smoothing).alias("_lang_total")))
    languages: dict[str, Language] = {}
    for lang, rows in itertools.groupby(groups.orderBy("lang", "source").collect(), lambda r: r.lang):
        names, totals = zip(*[(r.source, r._total) for r in rows])
        if any(totals):
            languages[lang] = Language(list(names), np.array(totals, np.int64))
    excess = (by_source.join(F.broadcast(groups), ["lang", "source"])
              .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                      (_share("n", "_total") - _share("_all", "_lang_total")).alias("value"))
              .filter("value > 0"))
    blocks = range(0, max((len(v.sources) for v in languages.values()), default=0), SOURCE_BLOCK)
    distances = [kept.select("lang", "found").mapInArrow(_distances(languages, first), "lang string, source string, "
                                                         "item string, value long") for first in blocks]
    pairs = (groups.select("lang", "source").join(F.broadcast(groups.select("lang", F.col("source").alias("item"))), "lang")
             .filter("source <> item"))
    if distances:
        summed = functools.reduce(DataFrame.union, distances).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        pairs = pairs.join(summed, ["lang", "source", "item"], "left")
    else:
        pairs = pairs.withColumn("value", F.lit(0).cast("long"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = [excess.withColumn("rank", place).filter(F.col("rank") <= top_words), pairs.withColumn("rank", place)]
    return ranked[0].union(ranked[1])


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison for all documents of a corpus."""
    return source_divergence(read_table(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH clean AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM clean),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM clean),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sizes AS (
    SELECT g.lang, g.source, coalesce((SELECT sum(n) FROM counts c WHERE c.lang = g.lang AND c.source = g.source), 0) AS n
    FROM groups g),
shares AS (
    SELECT k.lang, s.source, k.term, coalesce(c.n, 0) AS n,
           1 + (1000000000 * (coalesce(c.n, 0) + 5)::HUGEINT) // (s.n + 5 * l.v)::HUGEINT AS p,
           1 + (1000000000 * (k.n + 5)::HUGEINT) // (l.n + 5 * l.v)::HUGEINT AS q
    FROM kept k JOIN sizes s USING (lang) JOIN langs l USING (lang) LEFT JOIN counts c USING (lang, source, term)),
terms AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares WHERE n > 0 AND p > q),
pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT * FROM terms UNION ALL SELECT * FROM pairs))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""
