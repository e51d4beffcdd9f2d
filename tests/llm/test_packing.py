import itertools
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from kontor.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        position = packing.hilbert(cells, bits)
        assert sorted(position) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1) == 1).all()


def tokens_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def check(found, rows):
    by_doc, by_sequence = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc, text in rows:
        pieces, ids = sorted(by_doc.pop(doc), key=lambda r: r.start), tokens_of(text)
        assert [t for p in pieces for t in np.frombuffer(p.ids, "<u4")] == ids
        assert [p.start for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces])[:-1])
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    assert not by_doc
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == list(np.cumsum([0] + [p.length for p in pieces])[:-1])
        total = sum(p.length for p in pieces)
        assert total <= packing.LENGTH and total & (total - 1) == 0


def test_tokens_come_back_whole(documents):
    rows = [(1, "It's a test, isn't it? <|endoftext|> 12 345"), (2, None), (3, ""), (4, "é漢字🙂\u00a0\t\n  x" * 30), (5, "word " * 9000),
            (6, "a" * 5000), (None, "no id")]
    found = packing.pack(documents(rows), os.path.join(FOLDER, packing.VOCABULARY)).collect()
    check(found, rows)


def test_similar_documents_stand_together(documents):
    rows = [(i, " ".join([["red green blue", "one two three four", "lorem ipsum dolor"][i % 3]] * 20)) for i in range(60)]
    found = packing.pack(documents(rows).coalesce(1), os.path.join(FOLDER, packing.VOCABULARY)).collect()
    check(found, rows)
    order = [r.doc_id % 3 for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)) if r.start == 0]
    assert sum(a != b for a, b in zip(order, order[1:])) <= 4


def test_checksums_and_empty_table(documents):
    row = packing.packed_pieces(documents([(1, "some text")])).collect()
    ids = np.array(tokens_of("some text"), "<u4").tobytes()
    assert sum(r.length for r in row) == len(ids) // 4
    if len(row) == 1:
        assert row[0].ids_crc32 == zlib.crc32(ids)
    assert packing.packed_pieces(documents([])).count() == 0
