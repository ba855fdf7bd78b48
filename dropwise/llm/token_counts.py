"""Token counts of texts by byte-pair merging on numpy arrays.

The pre-tokens of many texts are held as one ragged array of symbols. Each
step applies, in every pre-token at once, its lowest-ranked pair; pre-tokens
without a mergeable pair are done, and their symbols are counted.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import read_table
from dropwise.llm.encoding import REMEMBERED, batches, byte_letters, pieces, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024
# How a byte-level tokenizer splits text before merging: contractions, words,
# numbers, other signs, blanks.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_RANK = np.iinfo(np.int64).max


class MergeCounter:
    """Counts the tokens of texts under the merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        self.symbol = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.symbol[byte] = vocabulary[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        rank = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.merged = pairs[rank], rank, merged
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.known: dict[str, int] = {}

    def _ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; none at a pre-token's last one."""
        pair = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        ranks = np.append(np.where(self.pairs[at] == pair, self.ranks[at], NO_RANK), NO_RANK)
        ranks[last] = NO_RANK
        return ranks

    def merge_counts(self, tokens: list[bytes]) -> np.ndarray:
        """The number of symbols left of each pre-token (none is empty)."""
        counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        symbols = self.symbol[np.frombuffer(b"".join(tokens), np.uint8)]
        owner = np.arange(len(tokens))
        sizes = counts.copy()
        while len(symbols):
            starts = np.cumsum(sizes) - sizes
            ranks = self._ranks(symbols, starts + sizes - 1)
            lowest = np.minimum.reduceat(ranks, starts)
            group = np.repeat(np.arange(len(sizes)), sizes)
            merge = (ranks == lowest[group]) & (ranks != NO_RANK)
            # In a run of equal symbols a pair may overlap the one before it:
            # every second one merges, counted from the run's first.
            follows = np.append(False, merge[:-1]) & merge
            if follows.any():
                place = np.arange(len(merge))
                run = np.maximum.accumulate(np.where(merge & ~follows, place, 0))
                merge &= (place - run) % 2 == 0
            symbols = np.where(merge, self.merged[np.minimum(ranks, len(self.merged) - 1)], symbols)
            sizes = sizes - np.add.reduceat(merge.astype(np.int64), starts)
            counts[owner] = sizes
            going = (lowest != NO_RANK) & (sizes > 1)
            symbols = symbols[~np.append(False, merge[:-1]) & going[group]]
            owner, sizes = owner[going], sizes[going]
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; special tokens inside a text count as one."""
        cut = [pieces(t or "") for t in texts]
        wanted = set().union(*cut)
        new = list(wanted - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {p: self.known[p] for p in wanted & self.known.keys()}
        tokens: list[str] = []
        until, extra = [], []
        for piece in new:
            parts = self.specials.split(piece) if self.specials else [piece]
            for part in parts:
                tokens += PRE_TOKEN.findall(part)
            until.append(len(tokens))
            extra.append(len(parts) - 1)
        distinct = list(dict.fromkeys(tokens))
        number = dict(zip(distinct, self.merge_counts([t.encode() for t in distinct]).tolist()))
        total = np.concatenate(([0], np.cumsum([number[t] for t in tokens], dtype=np.int64)))
        sums = np.diff(total[[0, *until]]) + np.array(extra, np.int64)
        self.known.update(zip(new, sums.tolist()))
        return [sum(map(self.known.__getitem__, c)) for c in cut]


@lru_cache(maxsize=2)
def merge_counter(path: str) -> MergeCounter:
    """The worker's counter for a tokenizer file, kept between tasks."""
    return MergeCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column; 0 for a null or empty text."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([n for some in batches(texts.tolist()) for n in merge_counter(tokenizer).count(some)], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of LIMIT tokens."""
    docs = read_table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), tokenizer_file(TOKENIZER)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
