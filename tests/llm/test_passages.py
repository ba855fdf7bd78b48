"""Removing repeated passages."""

from __future__ import annotations

import random

from dropwise.llm.passages import chunk_ends, text_chunks, without_repeats


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiéß", k=rng.randint(2, 9))) for _ in range(n))


def test_chunks_cover_the_text_and_depend_on_their_surroundings():
    text = words(1, 4000)
    ((_, bounds, digests),) = text_chunks([text])
    data = text.encode()
    parts = [data[s:e] for s, e in zip(bounds, bounds[1:])]
    assert b"".join(parts) == data and all(p.decode() for p in parts)
    assert 15 < len(data) / len(parts) < 80
    # Inserted words change only the chunks around them.
    at = len(text) // 2
    (_, _, others), (_, _, again) = text_chunks([text[:at] + " inserted words " + text[at:], text])
    assert list(again) == list(digests)
    assert len(set(digests) - set(others)) <= 5
    assert list(chunk_ends(b"")) == []


def test_a_passage_stays_in_the_first_document_only(spark):
    passages = [words(100 + i, 55) for i in range(40)]
    docs, clean = [], []
    for i, p in enumerate(passages):
        for copy in range(3):
            n = 3 * i + copy
            docs.append((n, f"{words(1000 + n, 30)}\n{p}\n{words(5000 + n, 30)}", "x"))
    for n in range(200, 230):
        clean.append((n, f"A short line that many texts share.\n{words(n, 80)}", "x"))
    table = spark.createDataFrame(docs + clean, "doc_id long, text string, start string").repartition(5)
    found = {r.doc_id: r for r in without_repeats(table, spans="cut").collect()}
    for n, text, _ in clean:
        assert found[n].text == text and found[n].cut is None
    whole = 0
    for n, text, _ in docs:
        if n % 3 == 0:
            assert found[n].text == text
        else:
            whole += passages[n // 3] in found[n].text
            assert found[n].text.startswith(text[:60]) and found[n].text.endswith(text[-60:])
            data = text.encode()
            for s, e in reversed(found[n].cut or []):
                data = data[:s] + data[e:]
            assert data.decode() == found[n].text
    assert whole <= 2


def test_passages_in_scripts_without_blanks(spark):
    def letters(seed: int, n: int, first: int, last: int) -> str:
        # Made-up text: random characters of a script.
        return "".join(map(chr, random.Random(seed).choices(range(first, last), k=n)))

    scripts = [(0x4E00, 0x9FA0), (0x3041, 0x3097), (0x0E01, 0x0E2F), (0x20000, 0x2A6D0)]
    docs, passages = [], {}
    for i in range(40):
        script = scripts[i % 4]
        passages[2 * i + 1] = letters(i, 100, *script)
        docs += [(2 * i + copy, letters(100 + 2 * i + copy, 60, *script) + passages[2 * i + 1] + letters(300 + 2 * i + copy, 60, *script)) for copy in (0, 1)]
    texts = dict(docs)
    found = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all(found[n] == texts[n] for n in texts if n % 2 == 0)
    assert all(found[n].startswith(texts[n][:60]) and found[n].endswith(texts[n][-60:]) for n in texts)
    assert sum(len(found[n]) <= 170 for n in passages) >= 36


def test_odd_rows(spark):
    long = words(3, 60)
    rows = [(5, long, 1), (5, long, 1), (None, long, 1), (6, None, 1), (7, "", 1), (8, long, None), (9, "ab" * 40_000, 1), (10, "x" + "ab" * 40_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    out = without_repeats(docs)
    assert out.columns == docs.columns
    found = sorted(((r.doc_id or -1, r.text) for r in out.collect() if r.doc_id not in (9, 10)), key=lambda r: (r[0], r[1] or ""))
    assert found == [(-1, long), (5, long), (5, long), (6, None), (7, ""), (8, "")]
    assert out.count() == len(rows)
    assert without_repeats(docs.limit(0)).count() == 0
