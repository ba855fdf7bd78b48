"""Benchmark items that occur in training documents.

Documents are taken in shards. Each shard's words become numbers, and the
suffixes of the shard that could hold a test window are sorted into a suffix
array. Every suffix of every benchmark item is then searched in it by
bisection, which gives all its occurrences; neighbouring occurrences join to
the longest verbatim matches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import free_name, read_table, saved

# Words are runs of ASCII letters, digits and non-ASCII bytes, in lower case.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
WINDOW = 10
# Benchmark text sent to the executors at a time; a larger benchmark is
# searched in several passes.
BLOCK_BYTES = 64 << 20
SHARD_BYTES = 8 << 20
RANGES = "array<struct<start: int, words: int>>"
RESULT = f"n_words long, n_hit long, hits {RANGES}, longest array<struct<item: string, start: int, words: int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class TestSuffixes:
    """The suffixes of benchmark items that start a window, as search keys."""

    vocabulary: dict[bytes, int]
    names: list[str]
    keys: list[bytes]
    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[Any, str | None]], window: int) -> "TestSuffixes":
        vocabulary: dict[bytes, int] = {}
        keys, item, offset, length = [], [], [], []
        names = []
        for name, text in items:
            ids = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)], ">u4")
            if name is None or not len(ids):
                continue
            names.append(str(name))
            data, n = ids.tobytes(), min(window, len(ids))
            for j in range(len(ids) - n + 1):
                keys.append(data[4 * j : 4 * (j + n)])
                item.append(len(names) - 1)
                offset.append(j)
                length.append(n)
        return cls(vocabulary, names, keys, np.array(item, np.int64), np.array(offset, np.int64), np.array(length, np.int64))


def search_shard(texts: list[str | None], before: list[Any], test: TestSuffixes) -> list[tuple]:
    """For each text of one shard a tuple of RESULT's fields.

    ``before`` has the word ranges hit by earlier parts of the benchmark.
    """
    get = test.vocabulary.get
    numbered = []
    sizes = []
    for t in texts:
        words = words_of(t)
        sizes.append(len(words))
        numbered.append(np.fromiter((get(w, 0) for w in words), np.uint32, len(words)))
        numbered.append(np.zeros(1, np.uint32))  # no match runs into the next text
    ids = np.concatenate(numbered)
    firsts = np.concatenate(([0], np.cumsum(np.array(sizes, np.int64) + 1)))
    at, suffix = occurrences(ids, test)

    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + test.length[suffix], -1)
    for first, ranges in zip(firsts.tolist(), before):
        for r in ranges if ranges is not None else ():
            change[first + r["start"]] += 1
            change[first + r["start"] + r["words"]] -= 1
    hit = np.diff(np.concatenate(([0], (np.cumsum(change) > 0).astype(np.int8))))
    hits: dict[int, list[dict]] = {}
    starts, stops = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    owners = np.searchsorted(firsts, starts, side="right") - 1
    for t, s, n in zip(owners.tolist(), (starts - firsts[owners]).tolist(), (stops - starts).tolist()):
        hits.setdefault(t, []).append({"start": s, "words": n})

    longest = longest_matches(at, suffix, firsts, test)
    return [(n, sum(r["words"] for r in hits.get(t, ())), hits.get(t, []), longest.get(t, [])) for t, n in enumerate(sizes)]


def occurrences(ids: np.ndarray, test: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Where each test suffix occurs among the word numbers: word positions and suffix numbers."""
    none = np.zeros(0, np.int64)
    if not test.keys:
        return none, none
    # Suffixes that begin with enough words of the benchmark's vocabulary for
    # its shortest window; all others can't be an occurrence.
    shortest, deepest = int(test.length.min()), int(test.length.max())
    unknown = np.flatnonzero(ids == 0)
    positions = np.arange(len(ids))
    positions = positions[unknown[np.searchsorted(unknown, positions)] - positions >= shortest]
    data = ids.astype(">u4").tobytes()  # compares like the numbers
    order = sorted((data[4 * p : 4 * (p + deepest)], p) for p in positions.tolist())
    suffixes = [k for k, _ in order]
    places = np.array([p for _, p in order], np.int64)

    # The suffixes that begin with a key lie next to each other.
    ranges: dict[bytes, tuple[int, int]] = {}
    for key in test.keys:
        if key not in ranges:
            lo = bisect_left(suffixes, key)
            ranges[key] = (lo, bisect_left(suffixes, key + b"\xff", lo))
    found = np.array([ranges[k] for k in test.keys], np.int64)
    counts = found[:, 1] - found[:, 0]
    suffix = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(suffix)) - np.repeat(np.cumsum(counts) - counts, counts)
    return places[found[suffix, 0] + within] if len(suffix) else none, suffix


def longest_matches(at: np.ndarray, suffix: np.ndarray, firsts: np.ndarray, test: TestSuffixes) -> dict[int, list[dict]]:
    """The longest match of each item in each text, the first one of equally long ones."""
    if not len(at):
        return {}
    # Occurrences of neighbouring suffixes of an item at neighbouring words are one match.
    item, length, shift = test.item[suffix], test.length[suffix], at - test.offset[suffix]
    o = np.lexsort((at, shift, item))
    at, item, length, shift = at[o], item[o], length[o], shift[o]
    new = np.concatenate(([True], (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)))
    start = np.flatnonzero(new)
    stop = np.concatenate((start[1:], [len(at)])) - 1
    words = at[stop] + length[stop] - at[start]
    text = np.searchsorted(firsts, at[start], side="right") - 1
    best: dict[int, dict[str, tuple[int, int]]] = {}
    for t, i, s, n in zip(text.tolist(), item[start].tolist(), (at[start] - firsts[text]).tolist(), words.tolist()):
        found, name = best.setdefault(t, {}), test.names[i]
        found[name] = max(found.get(name, (0, 0)), (n, -s))
    return {t: [{"item": i, "start": -s, "words": n} for i, (n, s) in sorted(found.items())] for t, found in best.items()}


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    into: str = "matches",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to each document what it shares with the benchmark, as struct ``into``.

    A match is a verbatim run of at least ``window`` words of an item, or a
    whole item with fewer words; letter case and punctuation don't count. The
    struct has ``n_words``, ``n_hit`` (words inside matches), ``hits`` (their
    ranges, in words) and ``longest`` (for each item that occurs its longest
    match, sorted by the item's id as a string).

    The benchmark is sent to the executors in blocks of about ``block_bytes``,
    one pass over the documents for each. Documents are not shuffled. Null
    and empty texts have no words and no matches; items without an id or
    without words match nothing; an id with several texts is one item.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("i"), F.col(item_text).alias("t")).where("i is not null and t is not null")
    blocks = (items.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // block_bytes + 1
    found = free_name([*docs.columns, into], "found")
    state = docs.withColumn(into, F.lit(None).cast(f"struct<{RESULT}>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("i"), F.lit(blocks)) == block).distinct().collect()
        sent = spark.sparkContext.broadcast(TestSuffixes.of([tuple(r) for r in rows], window))
        state = state.withColumn(found, _searched(sent)(F.col(text_col), F.col(f"{into}.hits")))
        seen = F.coalesce(F.col(f"{into}.longest"), F.array().cast("array<struct<item: string, start: int, words: int>>"))
        both = F.array_sort(F.concat(seen, F.col(f"{found}.longest")))
        state = state.withColumn(into, F.col(found).withField("longest", both)).drop(found)
        if blocks > 1:
            state = saved(state, "benchmark-matches")  # one block in memory at a time
    return state


def _searched(sent):
    """A function of texts and their ranges hit so far that searches the sent suffixes."""

    def search(texts: pd.Series, before: pd.Series) -> pd.DataFrame:
        out, first, size = [], 0, 0
        for n, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= SHARD_BYTES or n == len(texts):
                out += search_shard(texts[first:n].tolist(), before[first:n].tolist(), sent.value)
                first, size = n, 0
        return pd.DataFrame(out, columns=["n_words", "n_hit", "hits", "longest"])

    return F.pandas_udf(search, RESULT)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text") -> DataFrame:
    """The documents that share no match with the benchmark; all columns stay."""
    into = free_name(docs.columns, "matches")
    return benchmark_matches(docs, benchmark, window, into, text_col).where(F.col(f"{into}.n_hit") == 0).select(*docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that makes it unusable for training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    m = benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    items = F.transform("matches.longest", lambda x: x["item"])
    return m.select(
        "doc_id",
        "matches.n_words",
        "matches.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("matches.n_hit") > 0).alias("contaminated"),
        "matches.longest",
    )
