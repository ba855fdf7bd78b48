"""Encoding, token counts, packing and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dropwise.llm.encoding import encoder, pieces, tokenizer_file
from dropwise.llm.packing import binary_pieces, pack
from dropwise.llm.token_counts import merge_counter, token_count
from dropwise.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from dropwise.session import new_work_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

TEXTS = [
    None,
    "",
    " ",
    "Hello  world,\n\n it's 2024!  ",
    "a   b  c \td\x1c e",
    "aaaaaaaaaaaaaaaaaaaaa aaaa bbbbbbb",
    "text <|endoftext|> more<|endoftext|><|startoftext|>",
    "Größe, élève, 漢字かな, emoji 👩‍👩‍👧 é",
    "́ starts with a mark ́x",
    "ΣΑΣ Σ İstanbul ﻿",
    "word " * 3000,
]
letters = st.text(alphabet="ab eE'stlm1 \n\t  é漢!|<>́\x1c", max_size=60)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named(request):
    path = tokenizer_file(request.param)
    return path, Tokenizer.from_file(path)


def direct(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def encoded(path, texts, end_id=None):
    found, ends = encoder(path).encode(texts, end_id)
    return [x.tolist() for x in np.split(found, ends[:-1])]


def test_encoder_gives_the_ids_of_whole_texts(named):
    path, tokenizer = named
    assert encoded(path, TEXTS) == [direct(tokenizer, t) for t in TEXTS]
    assert encoded(path, TEXTS, 7) == [[*direct(tokenizer, t), 7] for t in TEXTS]


def test_forgetting_words_changes_nothing(named, monkeypatch):
    path, tokenizer = named
    monkeypatch.setattr("dropwise.llm.encoding.REMEMBERED", 3)
    for text in TEXTS:
        assert encoded(path, [text]) == [direct(tokenizer, text)]


def test_encoder_on_generated_texts(named):
    path, tokenizer = named

    @settings(max_examples=300, deadline=None)
    @given(letters)
    def check(text):
        assert "".join(pieces(text)) == text
        assert encoded(path, [text, "b", text]) == [direct(tokenizer, t) for t in (text, "b", text)]

    check()


@settings(max_examples=300, deadline=None)
@given(letters)
def test_merged_counts_on_generated_texts(text):
    path = tokenizer_file("byte_bpe_50k.json")
    assert merge_counter(path).count([text]) == [len(direct(encoder(path).tokenizer, text))]


def test_token_count_column(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = {r.doc_id: r.n for r in docs.select("doc_id", token_count(F.col("text"), path).alias("n")).collect()}
    assert found == {i: len(direct(tokenizer, t)) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 4095, 4096, 4097, 12_345])
def test_binary_pieces(n):
    cut = binary_pieces(n, 4096)
    assert [s for s, _ in cut] == [sum(k for _, k in cut[:i]) for i in range(len(cut))]
    assert sum(k for _, k in cut) == n
    assert all(k & (k - 1) == 0 and k <= 4096 for _, k in cut)


def test_packed_pieces_give_the_documents_back(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")], "doc_id long, text string, doc string").repartition(3)
    rows = pack(docs, path, end_id=2, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        want = direct(tokenizer, text) + [2]
        assert sum((ids(r.ids) for r in own), []) == want
        assert {r.doc_tokens for r in own} == {len(want)}
        assert all(r.length == len(r.ids) // 4 for r in own)
    assert pack(docs.limit(0), path, 2).count() == 0
    with pytest.raises(ValueError):
        pack(docs, path, 2, longest=100)


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_round_trip(bits, n):
    values = np.array(random.Random(n).choices([0, 1, 50_256, 2**32 - 1], k=n), "<u4")
    assert from_planes(to_planes(values, bits), n).tolist() == values.tolist()


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, monkeypatch, bits):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i * 3 - 9, t) for i, t in enumerate(TEXTS)] * 2 + [(None, "no id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, part int").repartition(4)
    out = new_work_dir(spark, "tokens")
    write_token_files(docs, out, path, end_id=0, bits=bits)
    found = sorted(read_token_files(spark, out).collect(), key=lambda r: r.start)
    at = 0
    for r, (i, t) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        assert (r.doc_id, r.start, ids(r.ids)) == (i, at, direct(tokenizer, t) + [0])
        assert zlib.crc32(r.ids) and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    empty = new_work_dir(spark, "tokens")
    write_token_files(docs.limit(0), empty, path, end_id=0)
    assert read_token_files(spark, empty).count() == 0
