import random
from collections import Counter

import pytest

from kontor.llm import sentences, substrings

LETTERS = "abcdefgh "


def shared_texts(seed, unit):
    """Texts that share passages, of which some are repeated within a text."""
    pick = random.Random(seed)
    fresh = lambda n: "".join(pick.choice(LETTERS) for _ in range(n)) if unit == "bytes" else " ".join(
        f"S{pick.randrange(10 ** 6)} tells of things and more things." for _ in range(n // 60 + 1))
    passages = [fresh(n) for n in (90, 120, 300)]
    rows = []
    for i in range(40):
        parts = [fresh(pick.randrange(5, 200))]
        for _ in range(pick.randrange(3)):
            parts += [pick.choice(passages)[pick.randrange(20) if unit == "bytes" else 0:], fresh(pick.randrange(5, 100))]
        rows.append((i, " ".join(parts)))
    return rows + [(50, None), (51, ""), (52, "é" * 200), (53, "ab " * 9000), (54, rows[3][1]), (55, "x"), (56, rows[3][1])]


def slow_cut(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[p:p + length] for _, b in texts for p in range(len(b) - length + 1))
    for i, b in texts:
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        runs = sum(1 for p, g in enumerate(gone) if g and (p == 0 or not gone[p - 1]))
        yield i, len(b), sum(gone), runs, bytes(c for c, g in zip(b, gone) if not g)


@pytest.mark.parametrize("bucket", [4096, 1])
def test_repeated_strings_equal_brute_force(documents, monkeypatch, bucket):
    monkeypatch.setattr(substrings, "BUCKET", bucket)
    rows = shared_texts(1, "bytes")
    found = substrings.remove_repeated(documents(rows), length=60).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(slow_cut(rows, 60))


def test_long_texts_are_worked_through_in_slices(monkeypatch):
    import numpy as np

    data = np.random.default_rng(3).integers(0, 4, 5000, dtype=np.uint8)
    whole = substrings.spans(data, 50)
    monkeypatch.setattr(substrings, "_SLICE", 700)
    sliced = substrings.spans(data, 50)
    at = lambda s: [(p, b) for first, end, b in zip(*s) for p in range(first, end)]
    assert at(whole) == at(sliced)


def test_short_texts_and_small_buckets_are_handled_together():
    import pyarrow as pa

    texts = [t.encode() for _, t in shared_texts(4, "bytes") if t]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["_doc", "_text"])
    (found,) = substrings._spans(60)([batch])
    assert len(set(found.column("_doc").to_pylist())) > 30
    pairs = [(doc, bucket, 0, texts[bucket][:90]) for bucket in range(20) for doc in (1, 2) if len(texts[bucket]) >= 90]
    spans = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], names=["_doc", "_bucket", "_first", "_bytes"])
    (repeated,) = substrings._sorted_buckets(60)([spans])
    assert repeated.num_rows == len(pairs) > 20


def test_a_repeated_row_is_cut_with_its_copy(documents):
    found = substrings.remove_repeated(documents([(1, "q" + "rst" * 50), (1, "q" + "rst" * 50), (None, "z")]), length=60).collect()
    assert sorted(r.n_removed for r in found) == [0, 151, 151]
    assert substrings.remove_repeated(documents([])).count() == 0


def slow_passages(rows, run):
    seen = {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        parts, gaps = sentences.split_sentences(text or "")
        gone = set()
        long = lambda k, end: len("\n".join(parts[k:end]).encode()) >= sentences.RUN_BYTES
        spans = [next(((k, end) for end in range(k + run, len(parts) + 1) if long(k, end)), None) for k in range(len(parts))]
        spans = [span for span in spans if span]
        for k, end in spans + [(spans[-1][0], len(parts))] if spans else []:
            span = "\n".join(parts[k:end])
            gone |= set(range(k, end)) if seen.get(span, (i, k)) != (i, k) else set()
            seen.setdefault(span, (i, k))
        left = "".join(p + g for k, (p, g) in enumerate(zip(parts, gaps)) if k not in gone)
        yield i, left.strip() if gone else text or "", len(gone)


@pytest.mark.parametrize("run, share", [(2, sentences.SHARE), (2, 40), (4, 1)])
def test_repeated_passages_equal_brute_force(documents, monkeypatch, run, share):
    # the shares make all runs frequent, some, and none
    monkeypatch.setattr(sentences, "SHARE", share)
    rows = shared_texts(2, "sentences")
    found = sentences.remove_repeated_passages(documents(rows), run=run).collect()
    expected = sorted(slow_passages(rows, run))
    assert sorted((r.doc_id, r.text, r.n_removed) for r in found) == expected
    assert sum(r[2] for r in expected) > 20


def test_sentences_and_gaps_give_the_text_back():
    for text in ("", "One. Two!\n\n Three", "A.B. c?  D…\tE", "文。字！x", "\n\n", " lead. trail. "):
        parts, gaps = sentences.split_sentences(text)
        assert "".join(p + g for p, g in zip(parts, gaps)) == text
    assert sentences.split_sentences("One. Two!\nThree")[0] == ["One.", "Two!", "Three"]


def test_passages_of_odd_tables(documents):
    again = " ".join(f"The {n} sentence of two says a little more than it would have to." for n in ("first", "second"))
    found = sentences.remove_repeated_passages(documents([(1, again), (1, again), (None, again), (2, None)])).collect()
    assert sorted(r.n_removed for r in found) == [0, 0, 2, 2]
    assert sentences.remove_repeated_passages(documents([])).count() == 0


def test_set_phrases_may_repeat(documents):
    rows = [(i, f"{words(i, 12)}. All rights reserved. Read more on the next page. {words(i + 9, 12)}.") for i in range(4)]
    found = sentences.remove_repeated_passages(documents(rows)).collect()
    assert sorted((r.doc_id, r.text) for r in found) == rows


def test_passages_of_short_sentences_are_found(documents):
    verse = "\n".join(f"Line {i}." for i in range(30))
    signs = "".join(f"{c}山{c}水。" for c in "春夏秋冬日月星雨雪花鳥風雲石木火土金田川")
    rows = [(1, verse), (2, f"Something of its own.\n{verse}"), (3, signs), (4, signs), (5, "No. No. No.")]
    found = {r.doc_id: r.text for r in sentences.remove_repeated_passages(documents(rows)).collect()}
    assert found == {1: verse, 2: "Something of its own.", 3: signs, 4: "", 5: "No. No. No."}


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(LETTERS[:-1]) for _ in range(pick.randrange(2, 9))) for _ in range(n))


def test_passages_without_sentence_marks_are_found(documents):
    whole, part = words(1, 2000), words(2, 60)
    rows = [(1, whole), (2, whole), (3, f"{words(3, 30)} {part} {words(4, 25)}"), (4, f"{words(5, 7)} {part} {words(6, 40)}")]
    found = {r.doc_id: r for r in sentences.remove_repeated_passages(documents(rows)).collect()}
    assert (found[1].text, found[2].text, found[3].text) == (whole, "", rows[2][1])
    middle = " ".join(part.split()[20:40])
    assert middle not in found[4].text and (found[4].n_sentences, found[4].n_removed) == (1, 1)
    assert found[4].text.startswith(words(5, 7)) and found[4].text.endswith(words(6, 40))
