"""Byte-pair encoding against the tiktoken library."""

from __future__ import annotations

import base64
import os
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dropwise.llm.byte_pairs import RANKS, byte_pairs, decoded, encoded, encoded_documents
from dropwise.llm.encoding import tokenizer_file
from dropwise.session import new_work_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# How the rank file's tokenizer splits text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None,
    "",
    " ",
    "it's we'll they've 'tis ''s !'s \n's",
    "Hello  world,\n\n it's 2024!  ",
    "<|endoftext|> is text",
    "Größe, 漢字かな, 👩‍👩‍👧 ٣٤ é\x85 x   y",
    "a" * 50_000,
    "word " * 3000,
    " " * 5000,
]


@pytest.fixture(scope="module")
def library():
    with open(tokenizer_file(RANKS), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoder_on_generated_texts(library):
    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.text(alphabet="'srevltmdab1!? \n\té漢٣ \x85", max_size=40), min_size=1, max_size=5))
    def check(texts):
        ids, sizes = byte_pairs(tokenizer_file(RANKS)).encode(texts)
        want = [library.encode_ordinary(t) for t in texts]
        assert (ids.tolist(), sizes.tolist()) == (sum(want, []), [len(w) for w in want])

    check()


def test_columns_round_trip(spark, library):
    path = tokenizer_file(RANKS)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string").repartition(3)
    tokens = docs.select("doc_id", encoded(F.col("text"), path).alias("t"))
    cut = [F.slice(F.col(f"t.{c}"), 2, 3) for c in ("ids", "offsets")]
    rows = tokens.select("doc_id", "t.*", decoded(F.col("t.ids"), F.col("t.offsets"), path).alias("data"), decoded(*cut, path).alias("some")).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id % len(TEXTS)] or ""
        want = library.encode_ordinary(text)
        tokens = library.decode_tokens_bytes(want)
        assert r.ids == want and bytes(r.data) == text.encode()
        assert r.offsets == [len(b"".join(tokens[:i])) for i in range(len(want))][: len(want)] if len(want) < 100 else r.offsets[0] == 0
        assert bytes(r.some) == b"".join(tokens[1:4])
    assert docs.limit(0).select(encoded(F.col("text"), path)).count() == 0


def test_forgetting_pieces_changes_nothing(library, monkeypatch):
    monkeypatch.setattr("dropwise.llm.byte_pairs.REMEMBERED", 3)
    pairs = byte_pairs.__wrapped__(tokenizer_file(RANKS))
    for text in ("one two three", "four five six one", "one"):
        assert pairs.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_digests_of_a_stored_table(spark, library):
    folder = new_work_dir(spark, "pairs-test")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    digest = lambda data: sha256(data).hexdigest()
    ids = [library.encode_ordinary(t or "") for t in TEXTS]
    want = [(i, len(x), digest(" ".join(map(str, x)).encode()), digest((t or "").encode())) for i, (x, t) in enumerate(zip(ids, TEXTS))]
    assert sorted(map(tuple, encoded_documents(spark, folder).collect())) == want
