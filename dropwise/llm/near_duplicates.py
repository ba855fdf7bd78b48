"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import free_name, read_table, saved, sized
from dropwise.llm.components import connected_components

SEED = 42
BITS = 64
# Segments of the ring. More of them give longer equal runs to look up (28
# bits here, at 2 differing bits), at one row per segment and fingerprint.
SEGMENTS = 16
# Groups with more fingerprints than this are linked through shared
# neighbours instead of pairwise; see near_duplicates().
PAIRWISE_GROUP = 200
# Bytes A-Z in lower case, all others as they are.
LOWER = bytes(range(256)).lower()
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text's word shingles, as a signed long."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), BLOCK):
        h = [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])]
        ones += np.unpackbits(np.array(h, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column; a null or blank text has fingerprint 0."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def run_mask(start: int, segments: int) -> int:
    """The bits of ``segments`` consecutive segments of the ring, as a signed long."""
    width = BITS // SEGMENTS
    mask = 0
    for s in range(start, start + segments):
        mask |= ((1 << width) - 1) << (s % SEGMENTS * width)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has one row per distinct fingerprint, in column ``f``.

    If two fingerprints differ in at most d bits, then from some segment of
    the ring on, the first k segments differ in at most k * d / SEGMENTS bits,
    for every k. The chain's first segments are therefore equal: they are the
    key of the lookup. Each further budget prunes the candidates before the
    full distance is taken.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distances of 0 to 2 bits are supported")
    equal = SEGMENTS if distance == 0 else (SEGMENTS - 1) // distance
    runs = F.array(*[F.struct(F.lit(s).alias("s"), F.col("f").bitwiseAND(F.lit(run_mask(s, equal))).alias("k")) for s in range(SEGMENTS)])
    keys = prints.select("f", F.inline(runs))

    crowded = saved(keys.groupBy("s", "k").count().where(F.col("count") > PAIRWISE_GROUP).select("s", "k"), "crowded")
    side = sized(crowded)
    few = keys.join(side, ["s", "k"], "left_anti")
    a, b = few.withColumnRenamed("f", "a"), few.withColumnRenamed("f", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differ) <= distance
    for budget in range(1, distance):
        # The longest chain that may differ in no more than this many bits.
        longest = ((budget + 1) * SEGMENTS - 1) // distance
        masks = F.array(*[F.lit(run_mask(s, longest)) for s in range(SEGMENTS)])
        within = (F.bit_count(differ.bitwiseAND(masks[F.col("s")])) <= budget) & within
    pairs = a.join(b, ["s", "k"]).where("a < b").where(within).select("a", "b").distinct()

    # Fingerprints of crowded groups: two within 2 bits have a common
    # neighbour at 1 bit or less from both, and all neighbours of one point
    # are within 2 bits of each other. At most 65 fingerprints share a point.
    flips = [F.lit(0)] + ([F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(BITS)] if distance else [])
    points = keys.join(side, ["s", "k"], "left_semi").select("f").distinct()
    points = points.select("f", F.explode(F.array(*[F.col("f").bitwiseXOR(x) for x in flips])).alias("p"))
    if distance == 1:
        # Sharing a flipped point means up to 2 bits: only points that are fingerprints count.
        points = points.join(prints.select(F.col("f").alias("p")), "p", "left_semi")
        return pairs.union(points.where("f != p").select(F.least("f", "p").alias("a"), F.greatest("f", "p").alias("b")).distinct())
    lowest = points.groupBy("p").agg(F.min("f").alias("a"), F.max("f").alias("z")).where("a != z").select("p", "a")
    return pairs.union(points.join(lowest, "p").where("a != f").select("a", F.col("f").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by small distances.

    Returns one row per input row: the id (under its name), ``fingerprint``
    (long) and ``component_id``, the smallest id of the documents that are
    reachable over links of at most ``distance`` differing bits.

    Work is done per distinct fingerprint, so any number of copies costs one
    row. Fingerprints with few candidates are compared pairwise; a group with
    more than PAIRWISE_GROUP candidates would give a pair for every two of
    them, so its members are linked through common neighbours, which finds
    the same links' components in linear space.

    A null or blank text has fingerprint 0, like all others of its kind.
    Repeated rows stay repeated. A row without an id joins its group, but
    gives it no name: a group without any id has a null ``component_id``. An
    empty table gives an empty result.
    """
    hashed = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("f"))
    hashed = saved(hashed, "fingerprints")
    prints = saved(hashed.groupBy("f").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_pairs(prints.select("f"), distance)).withColumnRenamed("node", "f")
    grouped = prints.join(roots, "f", "left").select("f", "first", F.coalesce("root", "f").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(firsts, "root").select("f", "component_id")
    return hashed.join(named, "f").select(F.col("id").alias(id_col), F.col("f").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates of a document with a smaller id.

    All columns stay. Rows with the same id and text are one document. Rows
    without an id can't be named as a copy of another row and all stay.
    """
    ids = near_duplicates(docs.where(F.col(id_col).isNotNull()), shingle, distance, id_col, text_col)
    first = free_name(docs.columns, "first_of_group")
    firsts = ids.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias(first)).distinct()
    kept = docs.join(firsts, docs[id_col] == firsts[first], "left_semi").dropDuplicates([id_col, text_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the first document of its near-duplicate group."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
