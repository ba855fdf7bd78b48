"""Packing documents into training sequences without padding."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import read_table
from dropwise.llm.encoding import batches, encoder, tokenizer_file

MAX_LENGTH = 4096
TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def binary_pieces(n: int, longest: int = MAX_LENGTH) -> list[tuple[int, int]]:
    """``n`` tokens cut into powers of two up to ``longest``, the long ones first: (start, length)."""
    out = [(start, longest) for start in range(0, n - longest + 1, longest)]
    at, rest = n - n % longest, n % longest
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            out.append((at, 1 << bit))
            at += 1 << bit
    return out


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = MAX_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut documents into sequences whose lengths are powers of two.

    A document's tokens and ``end_id`` are split as the binary digits of their
    number say. Each piece is a sequence of its own, so no sequence crosses
    documents and none is padded; a batch takes sequences of one length.

    One row per sequence: the id, ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` and ``sequence_id``. Each task returns its sequences by
    length, the longest first, and numbers them in that order, so sequences of
    one length lie together and can be read in batches.

    ``longest`` is a power of two. Null and empty texts have the one token
    ``end_id``. Repeated rows are packed each time; ids may be null.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for some in batches(texts.tolist()):
            ids, ends = encoder(tokenizer).encode(some, end_id)
            data, first = ids.tobytes(), 0
            for last in ends.tolist():
                out.append([{"start": s, "length": n, "ids": data[4 * (first + s) : 4 * (first + s + n)], "doc_tokens": last - first} for s, n in binary_pieces(last - first, longest)])
                first = last
        return pd.Series(out, dtype=object)

    pieces = F.pandas_udf(cut, "array<struct<start: long, length: long, ids: binary, doc_tokens: long>>")
    # Every document has a piece. For inline() Spark would look for empty
    # arrays first, and encode each text twice.
    rows = docs.select(F.col(id_col).alias("doc"), pieces(F.col(text_col)).alias("p")).select("doc", F.inline_outer("p"))
    rows = rows.sortWithinPartitions(F.desc("length"), "doc", "start", "ids")
    return rows.withColumn("sequence_id", F.monotonically_increasing_id()).withColumnRenamed("doc", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences: where each piece comes from and where it lies."""
    packed = pack(read_table(spark, folder, "documents"), tokenizer_file(TOKENIZER), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
