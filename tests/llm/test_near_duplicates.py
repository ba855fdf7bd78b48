"""Near-duplicates against a direct comparison of all fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from dropwise.llm import near_duplicates as nd
from dropwise.llm.components import connected_components

MASK = (1 << 64) - 1


def direct_fingerprint(text: str | None, n: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def direct_roots(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("text", [None, "", "  \n", "One", "one two", "Ä b c", "A b C d e f g " * 40])
def test_fingerprint(text):
    assert nd.simhash(text, 3) & MASK == direct_fingerprint(text and text.replace("\n", " "), 3)


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("group", [2, 200])
def test_links_give_the_components_of_all_pairs(spark, monkeypatch, distance, group):
    monkeypatch.setattr(nd, "PAIRWISE_GROUP", group)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {0, MASK, *centres}
    for c in centres:
        for _ in range(12):
            x = c
            for bit in rng.sample(range(64), rng.choice([1, 1, 2, 3, 4])):
                x ^= 1 << bit
            prints.add(x)
    prints = [signed(p) for p in sorted(prints)]
    links = nd.near_pairs(spark.createDataFrame([(p,) for p in prints], "f long"), distance)
    near = lambda a, b: ((a ^ b) & MASK).bit_count() <= distance
    assert all(near(r.a, r.b) for r in links.collect())
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == direct_roots(prints, near)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(200, 200), (201, 203), (203, 202), (202, 201)]
    rng.shuffle(edges)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 40)} | {202: 201, 203: 201}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


BASE = " ".join(f"word{i}" for i in range(400))
ROWS = [
    (3, BASE, "x"),
    (1, BASE.upper(), "x"),
    (2, BASE, None),
    (2, BASE, None),
    (7, "quite another text about other things", "x"),
    (9, None, "x"),
    (8, "  ", "x"),
    (None, BASE, "x"),
    (None, "no id and alone in its group", "x"),
]


def test_groups_and_kept_documents(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, f string")
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in nd.near_duplicates(docs).collect())
    assert found == [(-1, -1), (-1, 1), (1, 1), (2, 1), (2, 1), (3, 1), (7, 7), (8, 8), (9, 8)]
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, -1, 1, 7, 8]
    assert nd.near_duplicates(docs.limit(0)).count() == 0
    assert nd.keep_one_of_each(docs.limit(0)).count() == 0
