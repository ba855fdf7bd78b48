"""Passages that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import free_name, read_table, saved

# The rolling hash is 16 bits wide and moves up one bit a byte, so it depends
# on the last 16 bytes alone.
WINDOW = 16
GEAR = (np.arange(256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.uint16)
GEAR[0] = 0
# A chunk ends after one word in 5, in scripts that put no blanks between
# words after one character in 10, and in other text without blanks after one
# character in 256.
WORD_CUT = (1 << 16) // 5
UNSPACED_CUT = (1 << 16) // 10
CHAR_CUT = (1 << 16) // 256
BLOCK_BYTES = 4 << 20
# A repeated run shorter than this stays: a sentence of up to some 20 words that
# many texts share is a stock phrase, not a copied passage.
MIN_RUN_BYTES = 128

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
CONTINUES = np.zeros(256, bool)
CONTINUES[0x80:0xC0] = True
# Thai, Lao and Tibetan; Burmese; Khmer; Chinese and Japanese with their
# punctuation, compatibility, full-width and rare characters.
UNSPACED_SCRIPTS = ((0x0E00, 0x1080), (0x1780, 0x1800), (0x3000, 0xA000), (0xF900, 0xFB00), (0xFF00, 0xFFC0), (0x20000, 0x40000))
# By the two bytes before a character's last one, which 64 characters share.
UNSPACED = np.zeros(1 << 16, bool)
for _first, _end in UNSPACED_SCRIPTS:
    for _code in range(_first, _end, 64):
        _bytes = chr(_code).encode()
        UNSPACED[_bytes[-3] << 8 | _bytes[-2]] = True


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends (exclusive) of the chunks of ``data``, UTF-8 text without zero bytes at its end.

    Where a chunk ends depends on the 16 bytes before and on the byte after
    it, so an insertion moves no cut beyond its surroundings.
    """
    b = np.frombuffer(data, np.uint8)
    h = GEAR[b]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint16(step)
    last = SPACE[b]
    cut = h < np.where(last, WORD_CUT, CHAR_CUT)
    at = np.flatnonzero((h < UNSPACED_CUT) & CONTINUES[b])
    at = at[at >= 2]
    cut[at] |= UNSPACED[b[at - 2].astype(np.uint16) << np.uint16(8) | b[at - 1]]
    # Never inside a character, nor before a blank: blanks stay with the word before.
    cut[:-1] &= ~(CONTINUES[b[1:]] | SPACE[b[1:]])
    return np.flatnonzero(cut) + 1


def text_chunks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, chunk starts (bytes, with the end of the text last) and digests of each text."""
    block: list[tuple[int, bytes]] = []
    size = 0
    gap = bytes(WINDOW)

    def cut() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        # One pass over many texts; the zero bytes between them clear the hash.
        ends = chunk_ends(gap.join(t for _, t in block) + gap)
        at = 0
        for row, t in block:
            lo, hi = np.searchsorted(ends, (at, at + len(t)), side="right")
            inner = ends[lo:hi] - at
            bounds = np.concatenate(([0], inner[inner < len(t)], [len(t)]))
            edges = bounds.tolist()
            digests = np.array([xxhash.xxh3_64_intdigest(t[s:e]) for s, e in zip(edges, edges[1:])], np.uint64)
            yield row, bounds, digests.view(np.int64)
            at += len(t) + WINDOW

    for row, text in enumerate(texts):
        if text:
            t = text.encode()
            block.append((row, t))
            size += len(t)
            if size >= BLOCK_BYTES:
                yield from cut()
                block, size = [], 0
    if block:
        yield from cut()


def chunk_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chunks of every text: ``id``, ``start`` and ``stop`` (bytes) and ``digest``."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            part: list[tuple] = []
            n = 0
            for row, bounds, digests in text_chunks(batch["text"].tolist()):
                part.append((np.repeat(ids[row], len(digests)), bounds[:-1], bounds[1:], digests))
                n += len(digests)
                if n >= 1 << 18:
                    yield _frame(part)
                    part, n = [], 0
            if part:
                yield _frame(part)

    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(chunks, f"id {kind}, start int, stop int, digest long")


def _frame(part: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame({k: np.concatenate(v) for k, v in zip(("id", "start", "stop", "digest"), zip(*part))})


def cut_runs(text: str, chunks: list[tuple[int, int]], min_run: int) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without the runs of adjoining ``chunks`` of at least ``min_run`` bytes, and those runs."""
    runs: list[list[int]] = []
    for start, stop in sorted(chunks):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(stop, runs[-1][1])
        else:
            runs.append([start, stop])
    long = [(s, e) for s, e in runs if e - s >= min_run]
    if not long:
        return text, []
    data = text.encode()
    kept, at = [], 0
    for s, e in long:
        kept.append(data[at:s])
        at = e
    return b"".join([*kept, data[at:]]).decode(), long


def without_repeats(docs: DataFrame, min_run: int = MIN_RUN_BYTES, id_col: str = "doc_id", text_col: str = "text", spans: str | None = None) -> DataFrame:
    """Remove passages that a document with a smaller id already has.

    Texts are cut into chunks of some five words, or ten characters in scripts
    without blanks, at places that their content decides. A chunk counts as repeated if a document with a smaller id holds
    an equal one; runs of adjoining repeated chunks of at least ``min_run``
    bytes are removed. The first document with a passage keeps it, so no
    passage is lost. All columns stay; ``spans`` names a column to add, with
    the removed byte ranges of the old text (null if nothing was removed).

    Repeats within one document stay, and so do texts without an id. Rows that
    share an id are one document. Null and empty texts stay as they are. A
    text that repeats as a whole becomes empty. Equal digests of different
    chunks (64 bits) can only matter where several chunks in a row collide.
    """
    chunks = chunk_table(docs, id_col, text_col)
    firsts = chunks.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").select("digest", "first")
    # Spark splits the chunks of a very common digest between tasks only if the
    # join has no aggregation in its own stage.
    firsts = saved(firsts, "first-chunks")
    later = chunks.join(firsts, "digest").where("first < id").select("id", "start", "stop")
    key, found = free_name(docs.columns, "repeated_in"), free_name(docs.columns, "repeated_chunks")
    per_doc = later.groupBy(F.col("id").alias(key)).agg(F.collect_set(F.struct("start", "stop")).alias(found))
    per_doc = per_doc.where(F.aggregate(found, F.lit(0), lambda n, c: n + c["stop"] - c["start"]) >= min_run)

    def removed(texts: pd.Series, chunk_lists: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, chunk_lists):
            if found is None or text is None:
                out.append((text, None))
                continue
            # With the same id, another text may be shorter than the chunks' one.
            size = len(text.encode())
            new, runs = cut_runs(text, [(c["start"], c["stop"]) for c in found if c["stop"] <= size], min_run)
            out.append((new, [{"start": s, "stop": e} for s, e in runs] or None))
        return pd.DataFrame(out, columns=["text", "spans"])

    cut = F.pandas_udf(removed, "text string, spans array<struct<start: int, stop: int>>")
    joined = docs.join(per_doc, docs[id_col] == per_doc[key], "left")
    # Texts without repeats are not sent to Python.
    repeats = F.col(found).isNotNull()
    joined = joined.withColumn(key, cut(F.when(repeats, F.col(text_col)), F.col(found)))
    text = F.when(repeats, F.col(f"{key}.text")).otherwise(F.col(text_col)).alias(text_col)
    ranges = [F.col(f"{key}.spans").alias(spans)] if spans else []
    return joined.select(*[text if c == text_col else F.col(c) for c in docs.columns], *ranges)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have, and what was removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = without_repeats(docs, spans="removed")
    return cut.select("doc_id", "text", "removed", F.col("removed").isNotNull().alias("changed"))
