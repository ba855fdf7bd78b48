"""Line-first cleaning of documents and the rules that reject them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import free_name, read_table
from dropwise.llm.expressions import let, total, word_list

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# A document that loses more of its words to the line rules is rejected.
MAX_LOST_PERCENT = 30
# Signs that a line of prose doesn't have in so many of its words.
MAX_SYMBOL_PERCENT = 20
MAX_SHOUT_PERCENT = 50
# A line fails if boilerplate phrases make up this much of its characters.
MIN_BOILERPLATE_PERCENT = 30

# Notices that pages repeat and that say nothing about their subject.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|use of cookies|"
    r"(enable|requires?) javascript|lorem ipsum|subscribe to our newsletter|click here|"
    r"share (this|on) (page|facebook|twitter))\b"
)
# A menu: short entries between separators.
MENU = r"^[^|»›•]{1,30}([|»›•][^|»›•]{1,30}){2,}[|»›•]?\s*$"


def base_measures(text: Column) -> dict[str, Column]:
    """Counts of the base rules: words, their characters, symbols, repeated lines and repeated windows."""
    whole = F.coalesce(text, F.lit(""))
    words = word_list(text)
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(whole, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(F.transform(words, lambda w: F.xxhash64(w)), repeated_words),
    }


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of REPEAT_WINDOW words found twice or more.

    Windows are compared by a 64-bit hash of their words' hashes.
    """
    n = REPEAT_WINDOW
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - n), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(n)]))

    def in_repeats(found: Column) -> Column:
        # Equal windows lie side by side once sorted.
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
        starts = let(ordered, lambda s: F.sort_array(F.transform(twice(s), lambda x: x["i"])))
        return let(starts, lambda p: total(F.transform(p, lambda x, k: F.least(F.lit(n), F.coalesce(F.get(p, k + 1) - x, F.lit(n))))))

    some = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(in_repeats(w)))
    return F.when(F.size(hashes) > n, some).otherwise(F.lit(0).cast("long"))


def mostly_boilerplate(line: Column) -> Column:
    """Whether boilerplate phrases make up much of a line; prose may mention them."""
    left = F.length(F.regexp_replace(line, BOILERPLATE, ""))
    return line.rlike(BOILERPLATE) & ((F.length(line) - left) * 100 >= F.length(line) * MIN_BOILERPLATE_PERCENT)


def line_fails(line: Column) -> Column:
    """Whether a line is a menu, boilerplate, or more signs than prose.

    The mark before a Markdown heading is no sign.
    """
    sign = lambda w, i: w.rlike(r"[#*$%&|<>]{2}|!!$|^[|<>]$") & ~((i == 0) & w.rlike("^#{1,6}$"))
    signs = let(word_list(line), lambda words: F.size(F.filter(words, sign)) * 100 > F.size(words) * MAX_SYMBOL_PERCENT)
    return line.rlike(MENU) | mostly_boilerplate(line) | signs


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~line_fails(line)), "\n")


def quality_report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Judge every document: its columns and struct ``quality``.

    Lines are judged first and failing ones removed (``clean_text``). ``kept``
    is false for documents that fail the base rules (under MIN_WORDS words, or
    over MAX_REPEAT_PERCENT % of them in repeated windows) and for those that
    lose over MAX_LOST_PERCENT % of their words with the removed lines.

    A null text has no words and fails; its clean text is null. Nothing is
    shuffled, so repeated rows are judged alike.
    """
    into = free_name(docs.columns, "quality")
    text = F.col(text_col)
    clean = free_name([*docs.columns, into], "clean")
    out = docs.withColumns({into: F.struct(*[c.alias(k) for k, c in base_measures(text).items()]), clean: clean_lines(text)})
    q = lambda name: F.col(f"{into}.{name}")
    failed = (q("n_words") < MIN_WORDS) | (q("n_repeat_words") * 100 > q("n_words") * MAX_REPEAT_PERCENT)
    lost = q("n_words") - F.size(word_list(F.col(clean)))
    kept = ~failed & (lost * 100 <= q("n_words") * MAX_LOST_PERCENT)
    fields = [q(k).alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return out.select(*docs.columns, F.struct(*fields, failed.alias("base_failed"), kept.alias("kept"), lost.cast("long").alias("n_lost_words"), F.col(clean).alias("clean_text")).alias(into))


def clean_documents(docs: DataFrame, text_col: str = "text", chars_col: str = "n_chars") -> DataFrame:
    """The documents that pass, without their failing lines.

    All columns stay; ``chars_col``, if there is one, is the new text's length.
    """
    judged = quality_report(docs, text_col)
    into = judged.columns[-1]
    new = {text_col: F.col(f"{into}.clean_text"), chars_col: F.length(F.col(f"{into}.clean_text")).cast("long")}
    return judged.where(F.col(f"{into}.kept")).select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    judged = quality_report(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")
