"""Balanced shards of a corpus by k-d tree partitioning of its metadata."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log2
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.llm.common import BROADCAST_ROWS, read_table, saved, sized

# Steps in which a dimension is measured, and those that divide rows of equal
# measure.
STEPS = 4096
TIES = 1 << 16
# Rows numbered in one task.
NUMBERED = 100_000


def common_prefixes(df: DataFrame, names: list[str]) -> dict[str, int]:
    """How many bytes all texts of each text column begin with."""
    texts = [n for n in names if df.schema[n].dataType.typeName() == "string"]
    ends = [f(F.encode(n, "UTF-8")).alias(f"{i}{f.__name__}") for i, n in enumerate(texts) for f in (F.min, F.max)]
    found = df.agg(*ends).first() if ends else ()
    # What the first and the last text in byte order share, all between them share.
    return {n: len(commonprefix([bytes(x or b"") for x in found[2 * i : 2 * i + 2]])) for i, n in enumerate(texts)}


def coordinate(df: DataFrame, name: str, shared: int = 0) -> Column:
    """A dimension as a number: numbers on a log scale, texts by the six bytes after the ``shared`` first ones."""
    if df.schema[name].dataType.typeName() == "string":
        six = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), shared + 1, 6)), 12, "0")
        value = F.conv(six, 16, 10).cast("double")
    else:
        x = F.col(name).cast("double")
        value = F.signum(x) * F.log1p(F.abs(x))
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def kd_shards(docs: DataFrame, dimensions: list[str], target_bytes: int | None = None, shards: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Split documents into shards of nearly equal size that hold similar documents.

    The corpus is halved, by bytes, at the weighted median of its widest
    dimension, then each half along its own widest one, until shards have
    ``target_bytes`` (or there are ``shards``, a power of two). Width is the
    range of a node's values as a share of the corpus's range. Rows of the
    median's value, be it half of all, are divided by a hash of their id.

    Returns per row the id, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in its
    shard). A null text is an empty one; null metadata counts as zero; equal
    rows share a shard; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    shared = common_prefixes(docs, dimensions)
    axes = [coordinate(docs, d, shared.get(d, 0)).alias(f"x{i}") for i, d in enumerate(dimensions)]
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), *axes)
    rows = saved(rows.withColumn("tie", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(TIES))).withColumn("node", F.lit(0)), "shards")
    n, total = rows.agg(F.count("*"), F.sum("size")).first()
    if shards is None:
        shards = 1 << max(0, ceil(log2((total or 1) / target_bytes)))
    x = [f"x{i}" for i in range(len(dimensions))]
    whole = rows.agg(*[(F.max(c) - F.min(c)).alias(c) for c in x]).first()
    # Splits are joined to the rows: at most one per shard.
    side = F.broadcast if shards <= BROADCAST_ROWS else lambda df: df
    for _ in range(int(log2(shards))):
        rows = saved(_halved(rows, x, [whole[c] or 1.0 for c in x], side), "shards")
    return _numbered(rows.withColumnRenamed("node", "shard"), n).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def _halved(rows: DataFrame, x: list[str], whole: list[float], side: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node's rows in two new nodes of nearly equal size."""
    ranges = rows.groupBy("node").agg(F.sum("size").alias("bytes"), *[F.min(c).alias(f"low_{c}") for c in x], *[F.max(c).alias(f"high_{c}") for c in x])
    widths = [((F.col(f"high_{c}") - F.col(f"low_{c}")) / F.lit(w)).alias("width") for c, w in zip(x, whole)]
    widest = F.array_max(F.array(*[F.struct(w, F.lit(-i).alias("axis"), F.col(f"low_{c}").alias("low"), F.greatest(F.col(f"high_{c}") - F.col(f"low_{c}"), F.lit(1e-9)).alias("range")) for i, (c, w) in enumerate(zip(x, widths))]))
    nodes = ranges.select("node", "bytes", widest.alias("w"))

    value = F.array(*[F.col(c) for c in x])[-F.col("w.axis")]
    placed = rows.join(side(nodes), "node").withColumn("step", F.floor((value - F.col("w.low")) / F.col("w.range") * (STEPS - 1)))
    # The step in which half of the bytes is reached, then the tie within it.
    median = _half(placed.groupBy("node", "step").agg(F.sum("size").alias("s"), F.first("bytes").alias("bytes")), "step", F.lit(0))
    median = median.select("node", F.col("at").alias("median"), "before")
    placed = placed.join(side(median), "node")
    tied = placed.where("step = median").groupBy("node", "tie").agg(F.sum("size").alias("s"), F.first("bytes").alias("bytes"), F.first("before").alias("start"))
    border = _half(tied, "tie", F.col("start"), nearest=True).select("node", F.col("at").alias("border"))
    upper = (F.col("step") > F.col("median")) | ((F.col("step") == F.col("median")) & (F.col("tie") > F.col("border")))
    return placed.join(side(border), "node").select(*[(F.col("node") * 2 + upper.cast("int")).alias("node") if c == "node" else F.col(c) for c in rows.columns])


def _half(sums: DataFrame, key: str, start: Column, nearest: bool = False) -> DataFrame:
    """Per node the key ``at`` which half of its bytes is reached, and the bytes ``before`` it.

    With ``nearest``, the key up to which the bytes are nearest to half.
    """
    upto = Window.partitionBy("node").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    run = sums.withColumn("upto", F.sum("s").over(upto) + start)
    if nearest:
        return run.groupBy("node").agg(F.min_by(key, F.abs(F.col("upto") * 2 - F.col("bytes"))).alias("at"))
    return run.where("upto * 2 >= bytes").groupBy("node").agg(F.min(key).alias("at"), F.min(F.col("upto") - F.col("s")).alias("before"))


def _numbered(rows: DataFrame, n: int) -> DataFrame:
    """Add ``slot``: numbers from 0 without gaps in each shard.

    Shards are numbered in groups of some NUMBERED rows, each from the number
    of rows in the groups before it, so no task sees a whole shard.
    """
    groups = n // NUMBERED + 1
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(groups)))
    counts = saved(rows.groupBy("shard", "part").count(), "shard-counts")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")
    return rows.withColumn("slot", F.row_number().over(order)).join(sized(firsts), ["shard", "part"]).withColumn("slot", F.col("first") + F.col("slot") - 1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in 8 shards of nearly equal bytes, by language, source and length."""
    placed = kd_shards(read_table(spark, folder, "documents"), ["lang", "source", "n_chars"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
