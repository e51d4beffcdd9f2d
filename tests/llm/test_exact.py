import hashlib
import re

from kontor.llm import exact, frames

ROWS = [(5, "a b"), (3, "ab"), (7, "a  b"), (2, ""), (9, None), (4, " \n"), (1, "x" * 300 + "y"), (8, "x" * 300 + "z"),
        (6, "a b"), (None, "ab"), (10, "same"), (10, "same"), (11, "long " * 50_000)]


def brute(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    return {(i, min(group)[3], len(group)) for group in groups.values() for *_, i in group}


def test_groups_equal_brute_force(documents):
    found = exact.exact_duplicates(documents(ROWS)).collect()
    assert len(found) == len(ROWS)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == brute(ROWS)
    assert sum(r.kept for r in found) == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in ROWS})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_slots_that_collide_match_nothing_wrongly(documents, monkeypatch):
    monkeypatch.setattr(frames, "SLOTS", 2)
    found = exact.exact_duplicates(documents(ROWS)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == brute(ROWS)


def test_drop_keeps_columns_and_one_row_per_text(documents):
    docs = documents(ROWS)
    left = exact.drop_exact_duplicates(docs)
    assert left.schema == docs.schema
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(["7", "4", "1", "8", "6", "10", "11"])


def test_empty_table(documents):
    assert exact.exact_duplicates(documents([])).count() == 0
    assert exact.drop_exact_duplicates(documents([])).count() == 0


def test_query_returns_digests(spark, data_dir):
    found = exact.duplicate_texts(spark, f"{data_dir}/sf0.001").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    assert len(found) == len(texts)
    for r in found:
        bare = re.sub(r"[\x20\x09-\x0D]", "", texts[r.doc_id] or "")
        assert r.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
