"""Masking of free-text columns, and recovery of lost shift keys.

``mask_text``/``unmask_text`` apply a letter shift with a known key. When the
key is lost, ``recover_shift_keys`` tries every key 1..25 and keeps the one
under which the most space-separated pieces of the text are dictionary words.

Recovery shifts neither the texts nor the dictionary by every key. A shift
leaves the distances between a piece's letters as they are, so each piece and
each word is shifted once, to the form in which its first letter is an a. A piece
is a shifted word exactly when these forms are equal, and their first letters
give the key. Only matching pieces leave the join, and scores are counted per
(row, key) with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.functions.cipher import shift_text, unshift_text
from dropwise.operators.gate import accepted_rows
from dropwise.session import stored
from dropwise.sources.tables import Tables

KEYS = range(1, 26)
DEFAULT_SEED = 42


def mask_text(loans_raw: DataFrame, key: int = 3) -> DataFrame:
    """loan_reason with ASCII letters shifted by ``key``; null stays null."""
    return loans_raw.select("source_file", "line_no", shift_text(F.col("loan_reason"), key).alias("masked_reason"))


def unmask_text(loans_raw: DataFrame, key: int = 3) -> DataFrame:
    """loan_reason with ASCII letters shifted back by ``key``."""
    return loans_raw.select(
        "source_file", "line_no", unshift_text(F.col("loan_reason"), key).alias("unmasked_reason")
    )


# Characters outside ASCII whose lower case begins with an ASCII letter. A
# letter that a piece gets from them is not shifted, so such pieces are
# shifted back first and compared afterwards.
FOLDS_TO_ASCII = "[\u0130\u212a]"


# Key of a match that holds under every key, as the piece has no letter to shift.
EVERY_KEY = 0


def shift_form(text: Column) -> tuple[Column, Column]:
    """``text`` shifted so that its first lower-case letter is an a, and by how much.

    The distance is null, and says nothing, if there is no such letter.
    """
    first = F.regexp_extract(text, "[a-z]", 0)
    distance = F.when(first != "", F.ascii(first) - ord("a"))
    return unshift_text(text, F.coalesce(distance, F.lit(0))), distance


def _all_keys() -> Column:
    return F.sequence(F.lit(KEYS.start), F.lit(KEYS.stop - 1))


def best_keys(texts: DataFrame, word_list: DataFrame, text_col: str = "loan_reason") -> DataFrame:
    """(source_file, line_no, key, score) for texts with at least one match.

    The highest score wins, the smallest key on ties.
    """
    words = stored(word_list.select("word").distinct(), "words")
    raw = texts.select("source_file", "line_no", F.explode(F.split(F.col(text_col), " ", -1)).alias("raw"))
    folds = F.col("raw").rlike(FOLDS_TO_ASCII)
    pieces = raw.where(~folds).select("source_file", "line_no", F.lower("raw").alias("piece"))
    form, distance = shift_form(F.col("piece"))
    pieces = pieces.select("source_file", "line_no", form.alias("form"), distance.alias("distance"))
    form, distance = shift_form(F.col("word"))
    forms = stored(words.select(form.alias("form"), distance.alias("word_distance")), "word-forms")
    key = F.pmod(F.col("distance") - F.col("word_distance"), F.lit(26))
    # Pieces that are words as they stand have no key to recover.
    matches = pieces.join(forms, "form").where(F.col("distance").isNull() | (key != 0))
    matches = matches.select("source_file", "line_no", F.coalesce(key, F.lit(EVERY_KEY)).alias("key"))
    rare = raw.where(folds).select("source_file", "line_no", "raw", F.explode(_all_keys()).alias("key"))
    rare = rare.select("source_file", "line_no", "key", F.lower(unshift_text(F.col("raw"), F.col("key"))).alias("word"))
    matches = matches.unionByName(rare.join(words, "word").select("source_file", "line_no", "key"))
    scores = matches.groupBy("source_file", "line_no", "key").agg(F.count(F.lit(1)).alias("score"))
    every = F.col("key") == EVERY_KEY
    best = scores.groupBy("source_file", "line_no").agg(
        F.max(F.when(~every, _ranked("score"))).alias("best"), F.max(F.when(every, F.col("score"))).alias("always")
    )
    # Matches under every key raise all scores alike; alone, they leave the smallest key.
    best = best.withColumn("best", F.coalesce("best", F.lit(31 - KEYS.start)) + 32 * F.coalesce("always", F.lit(0)))
    return best.select("source_file", "line_no", *_unranked("best", "score"))


def _ranked(count: str) -> Column:
    """Count and key in one number that is largest for the highest count, then
    the smallest key; Spark takes the maximum of numbers without sorting."""
    return F.col(count) * 32 + (31 - F.col("key"))


def _unranked(best: str, count: str) -> tuple[Column, Column]:
    packed = F.col(best)
    return (31 - packed % 32).cast("int").alias("key"), F.shiftright(packed, 5).alias(count)


def recover_shift_keys_of(loans_raw: DataFrame, word_list: DataFrame) -> DataFrame:
    texts = loans_raw.where(F.col("loan_reason").isNotNull()).select("source_file", "line_no", "loan_reason")
    best = best_keys(texts, word_list)
    joined = texts.join(best, ["source_file", "line_no"], "left")
    key = F.coalesce(F.col("key"), F.lit(0)).cast("int")
    return joined.select(
        "source_file",
        "line_no",
        key.alias("key"),
        F.coalesce(F.col("score"), F.lit(0)).cast("bigint").alias("score"),
        F.when(key > 0, unshift_text(F.col("loan_reason"), key)).otherwise(F.col("loan_reason")).alias("recovered"),
    )


def recover_shift_keys(tables: Tables) -> DataFrame:
    """Per loan row with a reason: the best key, its score and the recovered text."""
    return recover_shift_keys_of(tables["loans_raw"], tables.word_list)


def drop_shift_keys(tables: Tables) -> DataFrame:
    """Per loans file: the most frequent recovered key, how many rows agree."""
    keys = recover_shift_keys(tables)
    per_key = keys.groupBy("source_file", "key").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_key.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"), F.max(_ranked("n")).alias("best")
    )
    return per_file.select("source_file", "rows", *_unranked("best", "agreeing")).withColumn("masked", F.col("key") != 0)


def drop_key(seed: int, feed: Column, ingest_date: Column, ingest_hour: Column) -> Column:
    """A key in 1..25 that depends only on the seed and the drop."""
    return (F.pmod(F.xxhash64(F.lit(seed), feed, ingest_date, ingest_hour), F.lit(25)) + 1).cast("int")


def mask_drop_rows(rows: DataFrame, seed: int = DEFAULT_SEED, column: str = "loan_reason") -> DataFrame:
    """Replace ``column`` with its text masked by each row's drop key.

    ``rows`` must carry feed, ingest_date and ingest_hour. The key is derived,
    never stored: rerunning with the same seed gives the same masked text.
    """
    key = drop_key(seed, F.col("feed"), F.col("ingest_date"), F.col("ingest_hour"))
    return rows.withColumn(column, shift_text(F.col(column), key))


def mask_loan_reasons(tables: Tables, seed: int = DEFAULT_SEED) -> DataFrame:
    """loan_reason of accepted loan rows masked with one key per drop."""
    rows = accepted_rows(tables, "loans")
    return mask_drop_rows(rows, seed).select("source_file", "line_no", F.col("loan_reason").alias("masked_reason"))
