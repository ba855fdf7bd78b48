"""Benchmark matches against a direct search of all windows."""

from __future__ import annotations

import random
import re

import pytest

from dropwise.llm.contamination import benchmark_matches, contaminated_documents, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def direct(text, items, window):
    doc = words(text)
    hit, found = set(), {}
    for name, item in items:
        w = words(item)
        if name is None or not w:
            continue
        n = min(window, len(w))
        for i in range(len(doc) - n + 1):
            for j in range(len(w) - n + 1):
                if doc[i : i + n] == w[j : j + n]:
                    hit.update(range(i, i + n))
                    k = n
                    while i + k < len(doc) and j + k < len(w) and doc[i + k] == w[j + k]:
                        k += 1
                    found[str(name)] = max(found.get(str(name), (0, 0)), (k, -i))
    return len(doc), len(hit), [(i, -s, k) for i, (k, s) in sorted(found.items())]


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_matches_equal_a_direct_search(spark, block_bytes):
    rng = random.Random(7)
    some = lambda n, of="abcdef": [rng.choice(of) for _ in range(n)]
    items = [(i, " ".join(some(rng.randint(10, 40)))) for i in range(12)]
    items += [(20, "Été, a-b!"), (21, "zz"), (22, ""), (23, None), (None, "a b c d e f a b c d"), (3, items[3][1]), (24, "q " * 30), (24, "r s t u v w x y z a b")]
    docs = [(i, " ".join(some(rng.randint(0, 300), "abcdefg"))) for i in range(15)]
    for i in range(15, 40):
        _, item = items[i % 12]
        part = item.split()[rng.randint(0, 5) :]
        docs.append((i, " ".join(some(20, "abcxyz")) + ". " + ", ".join(part).upper() + "\n" + " ".join(some(5, "xyz"))))
    docs += [(50, None), (51, ""), (52, "été A b"), (52, "été A b"), (None, "zz top zz"), (53, "q " * 50), (54, "r s t u v w x y z a b")]
    table = spark.createDataFrame([(a, b, "x") for a, b in docs], "doc_id long, text string, found string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = benchmark_matches(table, bench, window=10, block_bytes=block_bytes)
    assert out.columns == [*table.columns, "matches"]
    rows = out.collect()
    assert len(rows) == len(docs)
    for r in rows:
        m = r.matches
        assert (m.n_words, m.n_hit, [(x["item"], x["start"], x["words"]) for x in m.longest]) == direct(r.text, items, 10), r.doc_id
        assert sum(h["words"] for h in m.hits) == m.n_hit
    clean = {r.doc_id for r in without_benchmark(table, bench).collect()}
    assert clean == {i for i, t in docs if not direct(t, items, 10)[1]}
    assert without_benchmark(table, bench.limit(0)).count() == len(docs)
    assert without_benchmark(table.limit(0), bench).count() == 0


def test_documents_with_benchmark_passages(spark, sf0001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = contaminated_documents(spark, sf0001).collect()
    assert {r.doc_id for r in found} == set(texts)
    windows = {tuple(w[i : i + 10]) for _, t in items for w in [words(t)] for i in range(len(w) - 9)}
    hit = {d for d, t in texts.items() for w in [words(t)] if any(tuple(w[i : i + 10]) in windows for i in range(len(w) - 9))}
    assert {r.doc_id for r in found if r.contaminated} == hit
