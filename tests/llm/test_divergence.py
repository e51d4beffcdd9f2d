import random

import duckdb
import numpy as np

from kontor.llm import divergence


def same_as_sql(spark, path):
    got = {tuple(r) for r in divergence.source_divergence(spark.read.parquet(path)).collect()}
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    assert got == set(connection.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    return got


def test_documents_equal_sql(spark, data_dir):
    found = same_as_sql(spark, f"{data_dir}/sf0.01/documents.parquet")
    assert {r[2] for r in found} == {"pair", "term"}


def test_pointers_are_sorted_by_their_words():
    pick = random.Random(2)
    words = ["a" * pick.randint(1, 30) + pick.choice(["", "b", "ñ"]) for _ in range(500)]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, lengths = divergence.word_pointers(data, np.array([0, len(data)]))
    order, number = divergence.sort_pointers(data, starts, lengths)
    found = [data[s:s + n].tobytes().decode() for s, n in zip(starts[order], lengths[order])]
    assert found == sorted(words, key=str.encode)
    assert number.tolist() == [sorted(set(words), key=str.encode).index(w) for w in found]


def test_shares_are_exact_for_counts_beyond_64_bits():
    counts, total = np.array([0, 7, 10 ** 12 + 3]), 3 * 10 ** 12 + 1
    assert divergence.share(counts, total).tolist() == [1 + 10 ** 9 * c // total for c in counts.tolist()]


def test_odd_rows(spark, scratch_dir):
    common = [(f"word{'x' * (i % 3)} Straße 12 {'long' * 40}", "en", f"s{i % 3}") for i in range(90)]
    rows = common + [(None, "en", None), ("", None, "s1"), ("word " * 50_000, "en", "s1"), ("alone", "de", "s1"),
                     ("...", "de", "s9"), ("word", "en", "")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "text string, lang string, source string, term string, n string")
    path = f"{scratch_dir}/documents"
    docs.coalesce(1).write.parquet(path)
    found = same_as_sql(spark, f"{path}/*.parquet")
    assert ("de", "s9", "pair", "s1", 0, 1) in found and not any(r[2] == "term" and r[0] == "de" for r in found)
    assert divergence.source_divergence(docs.limit(0)).collect() == []
