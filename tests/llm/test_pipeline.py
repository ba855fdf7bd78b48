"""The corpus pipeline on small tables made for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from dropwise.session import new_work_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8))) for _ in range(n)) + "."


def test_stages_take_effect(spark):
    item, passage = prose(1, 30), prose(2, 60)
    docs = [(i, prose(100 + i), "en", "s", 0) for i in range(20)]
    docs += [
        (30, prose(105), "en", "s", 0),
        (31, f"{prose(300)} {item}", "en", "s", 0),
        (32, f"{prose(301)}\n{passage}", "en", "s", 0),
        (33, f"{passage}\n{prose(302)}", "en", "s", 0),
        (34, "too short", "en", "s", 0),
        (35, None, None, None, None),
    ]
    folder = new_work_dir(spark, "pipeline-test")
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = table
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, folder).collect(), table.schema)
        assert kept.columns == table.columns
        left[name] = {r.doc_id: r.text for r in kept.collect()}
    assert set(left["quality"]) == {*range(20), 30, 31, 32, 33}
    assert set(left["near_duplicates"]) == {*range(20), 31, 32, 33}
    assert left["repeated_passages"][32] == docs[22][1]
    assert passage not in left["repeated_passages"][33] and left["repeated_passages"][33].endswith(prose(302))
    assert left["repeated_passages"][3] == prose(103)
    assert set(left["decontamination"]) == {*range(20), 32, 33}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*range(20), 32, 33}


def test_empty_corpus(spark):
    folder = new_work_dir(spark, "pipeline-test")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
