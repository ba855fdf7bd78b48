"""Fill-in-the-middle texts against plain string slicing."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropwise.llm.fill_in_middle import BoundaryIndex, document_middles, fill_in_middle, restored
from dropwise.session import new_work_dir

TEXTS = [
    None,
    "",
    "a",
    "plain words, nothing else",
    "élève 漢字 😀 " * 50,
    "a" * 5000 + "漢" * 5000 + "é😀" * 3000,
    "a text with <S> in it",
    "almost <P a mark> <M <S",
    "ends with <",
    "x" * 300_000,
]


def expected(doc_id: object, text: str | None, seed: int = 1) -> tuple:
    """n, form, prefix and middle length, output: by slicing a string."""
    text = text or ""
    n = len(text)
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest() if doc_id is not None else sha256(str(seed).encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("aé漢😀"), st.integers(1, 400)), max_size=12))
def test_index_finds_every_boundary(runs):
    text = "".join(c * n for c, n in runs)
    index = BoundaryIndex(np.frombuffer(text.encode(), np.uint8))
    want = np.cumsum([0, *(len(c.encode()) for c in text)])
    ranks = np.arange(len(text) + 1)
    assert index.byte_at(ranks).tolist() == want.tolist()
    assert index.rank_at(want).tolist() == ranks.tolist()


def test_even_text_is_one_segment():
    assert len(BoundaryIndex(np.frombuffer(("abc" * 100_000).encode(), np.uint8)).firsts) == 1


def test_outputs_and_restored_texts(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(120)] + [(3, TEXTS[4], "again"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle(docs)
    found = made.select("*", restored(F.col("output"), F.col("form")).alias("back")).collect()
    want = [(i, *expected(i, t), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_a_stored_table(spark):
    folder = new_work_dir(spark, "middles-test")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    digest = lambda text: sha256(text.encode()).hexdigest()
    want = [(i, *expected(i, t)[:4], digest(expected(i, t)[4]), digest(t or "")) for i, t in enumerate(TEXTS)]
    found = document_middles(spark, folder)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(tuple, found.collect())) == want
