import random

import xxhash

from kontor.llm import simhash
from kontor.llm.simhash import BKTree


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition():
    words = [f"w{i}" for i in range(40)]
    pick = random.Random(1)
    for size in (0, 1, 2, 3, 4, 300, 1200):
        text = " \n".join(pick.choice(words).upper() for _ in range(size))
        assert simhash.simhash(text, 3) == slow_simhash(text)
    assert simhash.simhash(None, 3) == 0


def test_tree_finds_all_within_the_radius():
    pick = random.Random(2)
    values = [pick.getrandbits(8) for _ in range(100)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    assert sorted(tree.values) == sorted(set(values))
    for query in range(256):
        assert {tree.values[i] for i in tree.within(query, 2)} == {v for v in values if (v ^ query).bit_count() <= 2}


def near_values():
    pick = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        value = pick.getrandbits(64)
        for _ in range(pick.randrange(4)):
            values.add(value)
            for _ in range(pick.randrange(1, 5)):
                value ^= 1 << pick.randrange(64)
        values.add(value)
    # many values that agree on most bits, so that shards are dealt again
    base = pick.getrandbits(64)
    return sorted(values | {base ^ pick.getrandbits(14) for _ in range(150)})


def groups_of(values, links):
    group = {v: v for v in values}
    for a, b in links:
        old, new = group[a], group[b]
        group = {v: new if g == old else g for v, g in group.items()}
    return {frozenset(v for v in values if group[v] == g) for g in set(group.values())}


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 20)
    values = near_values()
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    rows = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(rows, 2).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    expected = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    assert groups_of(values, links) == groups_of(values, expected)


def test_odd_rows(documents):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents([(4, text), (2, text.upper().replace(" ", "\n")), (9, None), (3, ""), (7, "other words entirely"), (7, "other words entirely"),
                      (None, text), (11, "x " * 100_000)])
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(4, 2), (2, 2), (None, 2), (9, 3), (3, 3), (7, 7), (11, 11)} == found
    left = simhash.drop_near_duplicates(docs)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 7, 11]
    same_id = simhash.drop_near_duplicates(documents([(1, "one text about ships"), (1, "another text on trees"), (None, None)]))
    assert same_id.count() == 3
    assert simhash.near_duplicates(documents([])).count() == 0
