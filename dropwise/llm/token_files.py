"""Token ids of a corpus as compressed planes, in the order of the documents.

The files are a Parquet table, so that every store Spark writes to can hold
them. A row is a chunk of whole documents. Its ids are taken in blocks of
fixed size; a block's 32-bit ids are transposed into planes (all first bytes,
all second bytes, ..., or all first bits, ...), and each plane is compressed
with zstandard. High planes are nearly constant and shrink to almost nothing.

``ids/`` holds the chunks: ``part`` and ``chunk`` (their order), ``first`` (ids
of the same part before the chunk), ``n_ids``, ``docs`` (id and number of ids
of each document) and ``blocks`` (each block's planes). ``parts/`` holds one row
per part with ``part_first``, the ids of the corpus before it. Together they are the
index: a reader finds a token or document by these columns and decompresses
only the blocks it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.llm.common import read_table
from dropwise.llm.encoding import batches, encoder, tokenizer_file
from dropwise.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1 << 14
CHUNK_IDS = 1 << 18


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of one block of ids: 4 byte planes, or 32 bit planes."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        table = np.unpackbits(table, axis=1, bitorder="little")
        return [zstandard.compress(np.packbits(p).tobytes()) for p in table.T]
    return [zstandard.compress(np.ascontiguousarray(p).tobytes()) for p in table.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    table = np.stack([np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(table).view("<u4")[:, 0]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, bits: bool = False, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode documents and write their ids to ``path`` in ascending order of their id.

    Each document's ids end with ``end_id``. Null and empty texts have only
    that one. Rows without an id come first; rows with equal ids are ordered
    by their text. ``path`` must not exist. An empty table gives empty files.
    """

    def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        number, first, size = 0, 0, 0
        docs: list[dict] = []
        data: list[np.ndarray] = []

        def chunk() -> pd.DataFrame:
            ids = np.concatenate(data)
            blocks = [{"n": len(b), "planes": to_planes(b, bits)} for b in (ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS))]
            return pd.DataFrame({"part": [part], "chunk": [number], "first": [first], "n_ids": [len(ids)], "docs": [docs], "blocks": [blocks]})

        for frame in frames:
            names = iter(None if missing else int(i) for i, missing in zip(frame["id"], frame["id"].isna()))
            for some in batches(frame["text"].tolist()):
                ids, ends = encoder(tokenizer).encode(some, end_id)
                for own in np.split(ids, ends[:-1]):
                    docs.append({"id": next(names), "n": len(own)})
                    data.append(own)
                    size += len(own)
                    if size >= CHUNK_IDS:
                        yield chunk()
                        number, first, size, docs, data = number + 1, first + size, 0, [], []
        if docs:
            yield chunk()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    schema = "part int, chunk long, first long, n_ids long, docs array<struct<id: long, n: long>>, blocks array<struct<n: int, planes: array<binary>>>"
    # The planes are compressed already.
    rows.mapInPandas(chunks, schema).write.option("compression", "none").parquet(f"{path}/ids")
    parts = docs.sparkSession.read.parquet(f"{path}/ids").groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_first")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of token files: id, ``start`` (ids of the corpus before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first, docs, blocks in zip(frame["first"], frame["docs"], frame["blocks"]):
                data = b"".join(from_planes(list(b["planes"]), b["n"]).tobytes() for b in blocks)
                n = np.array([d["n"] for d in docs], np.int64)
                ends = np.cumsum(n)
                ids = [data[4 * s : 4 * e] for s, e in zip((ends - n).tolist(), ends.tolist())]
                yield pd.DataFrame({"id": pd.array([d["id"] for d in docs], "Int64"), "start": first + ends - n, "n_tokens": n, "ids": ids})

    chunks = spark.read.parquet(f"{path}/ids")
    # One row per task that wrote: as many as the shuffle had partitions.
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    placed = chunks.join(parts, "part").select((F.col("first") + F.col("part_first")).alias("first"), "docs", "blocks")
    return placed.mapInPandas(documents, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and list what they hold, read back from them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file(TOKENIZER), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
