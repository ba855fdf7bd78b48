"""Fill-in-the-middle training texts: a model sees a text's ends before its middle.

Cuts are drawn in code points, but texts are stored as UTF-8 bytes. Where each
code point begins is kept as a learned index: a few line segments that predict
every boundary to within a fixed error, and the small residual of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import read_table

# What comes before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
# A segment's largest error in bytes, so that residuals fit in one byte each.
MAX_ERROR = 120
# Bytes of text indexed at a time.
INDEXED = 4 << 20


class BoundaryIndex:
    """The byte at which each code point of UTF-8 text begins, and where the last one ends.

    ``firsts`` (the rank at which a segment starts), ``origins`` (its byte)
    and ``slopes`` (bytes per code point) predict a boundary; ``residuals``
    correct the prediction exactly.
    """

    def __init__(self, data: np.ndarray):
        # Continuation bytes are 10xxxxxx.
        boundaries = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.count = len(boundaries)
        self.firsts, self.slopes = fit_segments(boundaries, MAX_ERROR)
        self.origins = boundaries[self.firsts]
        sizes = np.diff(np.append(self.firsts, self.count))
        steps = np.arange(self.count) - np.repeat(self.firsts, sizes)
        guesses = np.repeat(self.origins, sizes) + np.rint(np.repeat(self.slopes, sizes) * steps).astype(np.int64)
        self.residuals = (boundaries - guesses).astype(np.int8)

    def byte_at(self, ranks: np.ndarray) -> np.ndarray:
        """Where the code points of these ranks begin."""
        segment = np.searchsorted(self.firsts, ranks, side="right") - 1
        guesses = np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)
        return self.origins[segment] + guesses + self.residuals[ranks]

    def rank_at(self, places: np.ndarray) -> np.ndarray:
        """Ranks of the code points that begin at these bytes, by halving."""
        low, high = np.zeros(len(places), np.int64), np.full(len(places), self.count - 1)
        while (low < high).any():
            middle = (low + high) // 2
            before = self.byte_at(middle) < places
            low, high = np.where(before, middle + 1, low), np.where(before, high, middle)
        return low


def fit_segments(values: np.ndarray, error: int) -> tuple[np.ndarray, np.ndarray]:
    """The fewest lines from a point of ``values`` that stay within ``error`` of all: firsts, slopes.

    A segment goes on for as long as some slope suits all of its points: each
    point narrows the range of slopes that do.
    """
    firsts, slopes = [], []
    first, reach = 0, 256
    while first < len(values):
        low, high, at = 0.0, np.inf, first + 1
        while at < len(values):
            some = values[at : at + reach]
            run = np.arange(at - first, at - first + len(some))
            rise = some - values[first]
            lows = np.maximum(np.maximum.accumulate((rise - error) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + error) / run), high)
            # The range only narrows, so the points that fit come first.
            fitting = int(np.count_nonzero(lows <= highs))
            if fitting:
                low, high = lows[fitting - 1], highs[fitting - 1]
            at += fitting
            if fitting < len(some):
                break
            reach *= 2
        firsts.append(first)
        slopes.append((low + high) / 2 if at > first + 1 else 1.0)
        reach = max(256, (at - first) // 2)
        first = at
    return np.array(firsts, np.int64), np.array(slopes)


def cut_bytes(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The bytes of each text before its cuts, which are given in code points; null for a null text."""
    texts, out = texts.cast(pa.large_string()), []
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    missing = texts.is_null().to_numpy(zero_copy_only=False)
    cuts = np.where(missing, 0, np.stack([c.to_numpy(zero_copy_only=False) for c in (first, second)]))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + INDEXED, side="right")) - 1)
        stop = min(stop, len(texts))
        starts = ends[at:stop] - ends[at]
        index = BoundaryIndex(data[ends[at] : ends[stop]])
        out.append(index.byte_at(index.rank_at(starts) + cuts[:, at:stop]) - starts)
        at = stop
    found = np.concatenate(out, axis=1) if out else cuts
    return pa.StructArray.from_arrays([pa.array(found[0], pa.int32()), pa.array(found[1], pa.int32())], names=["first", "second"], mask=pa.array(missing))


def draws(seed: int, row_id: Column, n: int) -> list[Column]:
    """``n`` repeatable random numbers of 32 bits for each id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), row_id.cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(n)]


def fill_in_middle(docs: DataFrame, seed: int = 1, marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each text at two random places and move its middle to the end.

    Returns per row the id, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Of the texts, PLAIN_PERCENT stay as they
    are (form ``plain``, no cuts); of the others, SUFFIX_FIRST_PERCENT have
    the suffix before the prefix (``spm``), the rest after it (``psm``).
    ``restored`` gives the text back.

    Null and empty texts give an empty plain output; a text that contains a
    mark is plain too. The numbers that cuts are drawn from depend on seed and
    id only, also in repeated rows and where the id is null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.char_length(text).cast("long").alias("n"), *[h.alias(f"h{i}") for i, h in enumerate(draws(seed, F.col(id_col), 4))])
    marked = F.contains("text", F.lit(marks[0])) | F.contains("text", F.lit(marks[1])) | F.contains("text", F.lit(marks[2]))
    form = (
        F.when((F.col("text") == "") | marked | (F.col("h2") % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(F.col("h3") % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    cuts = [F.col("h0") % (F.col("n") + 1), F.col("h1") % (F.col("n") + 1)]
    rows = rows.select("id", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    cut = F.arrow_udf(cut_bytes, "first int, second int")
    rows = rows.withColumn("at", cut(F.when(F.col("form") != "plain", F.col("text")), "first", "second"))

    data = F.col("text").cast("binary")
    prefix = F.substring(data, F.lit(1), F.col("at.first")).cast("string")
    middle = F.substring(data, F.col("at.first") + 1, F.col("at.second") - F.col("at.first")).cast("string")
    suffix = F.substring(data, F.col("at.second") + 1, F.octet_length("text")).cast("string")
    p, s, m = map(F.lit, marks)
    output = F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle)).when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(F.col("text"))
    is_cut = F.col("form") != "plain"
    return rows.select(
        F.col("id").alias(id_col), "n", "form",
        F.when(is_cut, F.col("first")).alias("prefix_chars"),
        F.when(is_cut, F.col("second") - F.col("first")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    p, s, m = map(F.lit, marks)
    head, middle = F.split_part(output, m, F.lit(1)), F.split_part(output, m, F.lit(2))
    prefix = F.when(form == "psm", F.split_part(F.split_part(head, s, F.lit(1)), p, F.lit(2))).otherwise(F.split_part(head, p, F.lit(2)))
    suffix = F.when(form == "psm", F.split_part(head, s, F.lit(2))).otherwise(F.split_part(F.split_part(head, p, F.lit(1)), s, F.lit(2)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut, with digests of the output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
