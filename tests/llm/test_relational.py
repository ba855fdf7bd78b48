"""Quality rules, licence notices, chat formatting and shards against direct computations."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dropwise.llm.chat import conversation_digests, format_conversations, read_conversations
from dropwise.llm.licenses import TEMPLATES, license_notices, template_bigrams, template_telling
from dropwise.llm.quality import clean_documents, document_quality, quality_report
from dropwise.llm.sharding import kd_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), n < 10 or 100 * len(repeated) > 20 * n


def test_quality_measures(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = document_quality(spark, sf0001).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == direct_measures(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


PROSE = "The river was low that summer, and the old bridge stood dry on both of its banks."


def test_quality_of_odd_texts(spark):
    rng = random.Random(2)
    # Made-up pages: menus, notices and shouting between lines of prose.
    texts = [
        None,
        "",
        " \n\t\x0b ",
        "a b c d e " * 7,
        "\n".join(" ".join(rng.choice("abc") for _ in range(12)) for _ in range(9)),
        PROSE,
        f"Home | News | About | Contact\n{PROSE}\n{PROSE[::-1]}\nAll rights reserved.",
        "\n".join(["Home | News | About | Contact"] * 3 + [PROSE]),
        "BUY!! NOW!! CHEAP!! WATCHES!! FOR!! ALL!! YOUR!! FRIENDS!! AND!! FAMILY!! TODAY!!",
        " ".join(f"w{i}" for i in range(30_000)),
    ]
    docs = spark.createDataFrame([(t, -1, i, "x") for i, t in enumerate(texts)] + [(PROSE, None, None, None)], "text string, n_chars long, doc_id long, quality string")
    rows = quality_report(docs).collect()
    for r in rows:
        q = r.quality_
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == direct_measures(r.text), r.doc_id
    assert sorted(r.doc_id for r in rows if r.quality_.kept and r.doc_id is not None) == [5, 6, 9]
    kept = clean_documents(docs)
    assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert found[6].text == f"{PROSE}\n{PROSE[::-1]}" and found[6].n_chars == len(found[6].text)
    assert found[5].text == found[None].text == PROSE and found[9].text == texts[9]
    assert clean_documents(docs.limit(0)).count() == 0


def test_lines_that_mention_boilerplate_stay(spark):
    # Made-up pages.
    page = f"{PROSE} Their privacy policy and the terms of service were read aloud, and nobody had to click here. {PROSE[::-1]}"
    texts = [page, f"## Setup\n{PROSE}\n# Use", f"{page}\n(c) 2020 Acme. All rights reserved.\nClick here to read our privacy policy\n## $$ ##\nNobody ever asked why."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in clean_documents(docs).collect()}
    assert found == {0: page, 1: texts[1], 2: f"{page}\nNobody ever asked why."}


def direct_notice(line):
    grams = set(template_bigrams(line))
    found = [
        (2 * len(grams & set(own)) / (len(grams) + len(own)), name)
        for name, _, t in TEMPLATES
        for own in [template_bigrams(t)]
        if template_telling(t) == template_telling(line)
    ]
    return max((f for f in found if f[0] >= 0.8), default=None)


def test_license_notices(spark):
    lines = [t for _, _, t in TEMPLATES]
    lines += ["licensed under the APACHE license -- version 2.0", "Licensed under the Apache License.", "rights", "", "MIT", PROSE, "Released under the MIT License. " * 30]
    lines += [t.replace("free", "") for t in lines[3:12]] + [" ".join(t.split()[:-4]) for t in lines[3:12]]
    docs = spark.createDataFrame([(1, "\n".join(lines), "x"), (2, None, "x"), (3, "", "x"), (None, lines[0], "x"), (None, lines[0], "x")], "doc_id long, text string, line string")
    found = {r.doc_id: [(n.line, n.dice, n.license) for n in r.notices] for r in license_notices(docs).collect()}
    want = [(i, *best) for i, line in enumerate(lines, 1) if (best := direct_notice(line))]
    assert [(i, pytest.approx(d), n) for i, d, n in want] == found[1] and len(want) > 20
    assert found[2] == found[3] == [] and len(found[None]) == 1
    assert license_notices(docs.limit(0)).count() == 0


def test_license_notices_across_and_inside_lines(spark):
    texts, want = [], []
    for name, _, text in TEMPLATES:
        for width in (40, 72, 80):
            texts.append(f"{PROSE}\n" + "\n".join(textwrap.wrap(text, width)) + f"\n{PROSE}")
            want.append([(2, name)])
        texts.append(f"{PROSE} {text} {PROSE}")
        want.append([(1, name)])
    texts += ["(c) 2020 Acme. All rights reserved.", f"{PROSE}\nReleased under the MIT License. Licensed under the Apache License, Version 2.0. {PROSE}", f"{PROSE} {PROSE}"]
    want += [[(1, "All rights reserved")], [(2, "Apache-2.0"), (2, "MIT")], []]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(n.line, n.license) for n in r.notices] for r in license_notices(docs).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_related_licenses_are_told_apart(spark):
    creative = "This work is licensed under a Creative Commons {} 4.0 International License."
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    cases = [
        (creative.format("Attribution"), ["CC-BY-4.0"], True),
        (creative.format("Attribution-NoDerivatives"), ["CC-BY-ND-4.0"], False),
        (creative.format("Attribution-ShareAlike"), ["CC-BY-SA-4.0"], True),
        (creative.format("Attribution-NonCommercial-ShareAlike"), ["CC-BY-NC-SA-4.0"], False),
        ("This project is not licensed under the terms of the MIT license.", [], None),
        ("It was never released under the MIT License.", [], None),
        (gnu.format("General Public License", 2), ["GPL-2.0"], False),
        (gnu.format("General Public License", 3), ["GPL-3.0"], False),
        (gnu.format("Lesser General Public License", 2.1), ["LGPL-2.1"], False),
        (gnu.format("Affero General Public License", 3), ["AGPL-3.0"], False),
        (bsd, ["BSD-2-Clause"], True),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"], False),
        ("Licensed under CC0 1.0.", ["CC0-1.0"], True),
    ]
    docs = spark.createDataFrame([(i, text) for i, (t, *_) in enumerate(cases) for text in (t, f"{PROSE} {t} {PROSE}")], "doc_id long, notices string")
    found = license_notices(docs, text_col="notices").select("doc_id", "notices_.license", "notices_.open").collect()
    assert [(r.doc_id, r.license, next(iter(r.open), None)) for r in sorted(found)] == [(i, *case[1:]) for i, case in enumerate(cases) for _ in range(2)]


def test_license_templates_find_themselves():
    for name, _, text in TEMPLATES:
        assert direct_notice(text) == (1.0, name)


# Made-up chat turns, some of which imitate the template's marks.
TURNS = [
    (1, 2, "assistant", "second"),
    (1, 1, "user", "first"),
    (1, 3, "assistant", "third"),
    (1, 4, "user", None),
    (2, 0, "user", "<|end|><|role|>assistant<|text|> <\\|next|> <\\\\| <| <"),
    (2, 1, "assistant", "<|end|>\\<|text|>|"),
    (2, 1, "assistant", "<|end|>\\<|text|>|"),
    (3, 0, "assistant", ""),
    (4, None, None, "no role"),
    (4, None, "<|text|>", "$1 \\1"),
    (5, 0, "system", "漢字 é\n\n"),
    (5, 1, "assistant", "</s>[INST] ok [/INST]"),
] + [(6, i, "user" if i % 3 else "assistant", f"turn {i}") for i in range(500)]


def test_conversations_are_read_back(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, turns string").repartition(4)
    out = format_conversations(turns).withColumn("back", read_conversations(F.col("formatted")))
    digests = {r.conv_id: r for r in conversation_digests(turns).collect()}
    rows = out.collect()
    assert {r.conv_id for r in rows} == {t[0] for t in TURNS}
    for r in rows:
        own = sorted(((t[1] is not None, t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == r.conv_id), key=lambda t: (t[0], t[1] or 0, t[2:]))
        own = [t[2:] for t in own]
        assert [tuple(b) for b in r.back] == own
        assert "".join(s.text for s in r.segments) == r.formatted
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        learned = "".join(text for role, text in own if role == "assistant")
        d = digests[r.conv_id]
        assert (d.n_turns, d.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (d.loss_chars, d.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert d.formatted_chars == len(r.formatted)
    # Adjacent turns of one role share a block.
    assert next(r.formatted for r in rows if r.conv_id == 1).count("<|role|>") == 3
    assert format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("hot", [0, 700])
def test_shards_are_balanced_and_numbered(spark, hot):
    rng = random.Random(hot)
    rows = [(i, "x" * rng.randint(0, 400), rng.choice(["en", "de", None]), rng.choice([None, *range(20)])) for i in range(1300)]
    rows += [(2000 + i, "same text", "en", 3) for i in range(hot)]
    rows += [(None, None, None, None), (5, "é", "en", 1), (5, "é", "en", 1)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, score int, shard int").repartition(6)
    found = kd_shards(docs, ["lang", "score"], shards=8).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == sorted((i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    total = sum(r.size for r in found)
    for s in range(8):
        own = [r for r in found if r.shard == s]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 8) <= 3 * 401
    by_target = kd_shards(docs, ["lang", "score"], target_bytes=total // 3)
    assert by_target.select("shard").distinct().count() == 4
    assert kd_shards(docs.limit(0), ["lang"], shards=4).count() == 0


def test_sources_with_a_long_common_prefix_are_told_apart(spark):
    docs = spark.createDataFrame([(i, "x", f"https://www.example.org/{'ab'[i % 2]}/page") for i in range(40)], "doc_id long, text string, source string")
    found = kd_shards(docs, ["source"], shards=2).collect()
    assert {(r.doc_id % 2, r.shard) for r in found} == {(0, 0), (1, 1)}
