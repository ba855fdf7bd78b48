"""The ingestion ledger: an append-only table of (folder, dataset, valid, saved).

Runs append a record when a file is validated and again when its data is
written; the current state of a key is the fold of its records, so the ledger
survives restarts and is never updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.functions import paths
from dropwise.sources.landing import dataset_files

LEDGER_COLUMNS = ["folder", "dataset", "valid", "saved", "recorded_at"]


def _advance(valid, saved):
    """Rank of a record among those sharing a time: saved, rejected, valid, unvalidated."""
    return (
        F.when(saved, F.lit(3))
        .when(valid == F.lit(False), F.lit(2))
        .when(valid == F.lit(True), F.lit(1))
        .otherwise(F.lit(0))
    )


def ledger_state(ledger: DataFrame) -> DataFrame:
    """Current (valid, saved) per (folder, dataset): the latest, most advanced record."""
    order = F.struct(F.col("recorded_at"), _advance(F.col("valid"), F.col("saved")))
    return (
        ledger.groupBy("folder", "dataset")
        .agg(
            F.max_by(F.struct("valid", "saved"), order).alias("s"),
            F.count(F.lit(1)).alias("records"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
        .select("folder", "dataset", "s.valid", "s.saved", "records", "last_recorded_at")
    )


def pending_files(landing_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """new, resume or skip for every dataset file, given the ledger."""
    files = dataset_files(landing_files).select("path", "dataset", paths.folder("path").alias("folder"))
    state = ledger_state(ledger).select("folder", "dataset", "valid", "saved")
    action = (
        F.when(F.col("saved") | (F.col("valid") == F.lit(False)), F.lit("skip"))
        .when(F.col("valid") == F.lit(True), F.lit("resume"))
        .otherwise(F.lit("new"))
    )
    return files.join(state, ["folder", "dataset"], "left").select(
        "path", "dataset", "folder", F.coalesce(action, F.lit("new")).alias("action")
    )
