"""The corpus pipeline: from raw documents to training sequences.

Each stage is a function of (spark, docs, folder) that takes the documents its
predecessor kept. Between stages the documents are written as Parquet, so a
later stage never repeats an earlier one. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropwise.llm.common import read_table, saved
from dropwise.llm.contamination import without_benchmark
from dropwise.llm.encoding import tokenizer_file
from dropwise.llm.near_duplicates import keep_one_of_each
from dropwise.llm.packing import END_ID, TOKENIZER, pack
from dropwise.llm.passages import without_repeats
from dropwise.llm.quality import clean_documents


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that fail or lose too much."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle=3, distance=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has."""
    return without_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold benchmark passages."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return pack(docs, tokenizer_file(TOKENIZER), END_ID)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
