"""Letter-shift masking: examples, exact round trips and key recovery against a direct search."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dropwise.functions.cipher import shift_text, unshift_text
from dropwise.operators import masking


def _shift(spark, texts, key):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(shift_text(F.col("t"), key)).collect()]


def test_examples(spark):
    assert _shift(spark, ["Hello World"], 30) == ["Lipps Asvph"]
    assert _shift(spark, ["Hello World"], -1) == ["Gdkkn Vnqkc"]
    assert _shift(spark, ["Hello World", None], 26) == ["Hello World", None]


def test_round_trip_every_key_keeps_other_characters(spark):
    text = "Zebra, été 2025 — café; naïve x-ray?\tEnd"
    df = spark.createDataFrame([(k, text) for k in range(-30, 31)], "k int, t string")
    out = df.select(
        "k", unshift_text(shift_text(F.col("t"), F.col("k")), F.col("k")).alias("back"),
        shift_text(F.col("t"), F.col("k")).alias("masked"),
    ).collect()
    for r in out:
        assert r.back == text
        assert len(r.masked) == len(text)
        assert [c for c in r.masked if not c.isascii()] == [c for c in text if not c.isascii()]


def _direct(text, words):
    """Try each key 1..25 on the text itself, as a reader would by hand."""
    def unshift(s, k):
        out = []
        for c in s:
            if "a" <= c <= "z":
                out.append(chr((ord(c) - 97 - k) % 26 + 97))
            elif "A" <= c <= "Z":
                out.append(chr((ord(c) - 65 - k) % 26 + 65))
            else:
                out.append(c)
        return "".join(out)

    best_key, best_score = 0, 0
    for k in range(1, 26):
        score = sum(1 for p in unshift(text, k).split(" ") if p.lower() in words)
        if score > best_score:
            best_key, best_score = k, score
    return best_key, best_score, (unshift(text, best_key) if best_key else text)


def _recover(spark, texts, words):
    from tests.builders import make_tables

    t = make_tables(spark, loans=[("CUST000001", "Auto Loan", "1000", "2025-01-01", txt, "/f/loans.txt", i + 1)
                                  for i, txt in enumerate(texts)], words=list(words))
    rows = masking.recover_shift_keys(t).orderBy("line_no").collect()
    return [(r.key, r.score, r.recovered) for r in rows]


def test_recovery_examples(spark):
    assert _recover(spark, ["Lipps Asvph", "Lipps, Asvph!"], {"hello", "world"}) == [
        (4, 2, "Hello World"), (0, 0, "Lipps, Asvph!")]
    assert _recover(spark, ["j"], {"a", "i"}) == [(1, 1, "i")]


def test_recovery_matches_direct_search(spark):
    rng = random.Random(7)
    vocab = ["loan", "car", "home", "school", "fees", "repair", "the", "for", "and", "a", "i", "rent"]
    words = set(vocab) | {"", "Capital", "end."}
    texts = []
    for _ in range(60):
        plain = " ".join(rng.choice(vocab + ["Zed", "x", "", "q!"]) for _ in range(rng.randint(1, 12)))
        key = rng.randint(0, 25)
        texts.append("".join(
            chr((ord(c) - 97 + key) % 26 + 97) if "a" <= c <= "z" else
            chr((ord(c) - 65 + key) % 26 + 65) if "A" <= c <= "Z" else c for c in plain))
    # The Kelvin sign and the dotted capital I become ASCII letters in lower case only.
    texts += ["\u212ab", "\u212ab lb", "b\u0130", "\u0130 \u212a \u212a"]
    words |= {"ka", "k", "ai\u0307", "i\u0307"}
    assert _recover(spark, texts, words) == [_direct(t, words) for t in texts]


def test_drop_key_is_stable_and_in_range(spark):
    df = spark.createDataFrame(
        [("f", "2025-05-18", h) for h in range(24)], "feed string, d string, h int"
    ).select(masking.drop_key(42, F.col("feed"), F.to_date("d"), F.col("h")).alias("k"))
    first = [r.k for r in df.collect()]
    assert first == [r.k for r in df.collect()]
    assert all(1 <= k <= 25 for k in first)
