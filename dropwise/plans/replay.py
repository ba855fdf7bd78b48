"""Quarantined files whose producers sent a corrected version.

A correction has the path of the file it replaces and stands for all of it.
Quarantine is append-only: rows leave it by a record of their file and run in
a table of released files.

A replay stores its corrections first and releases the rows they replace
last, each under the name of its run. One that stopped in between is finished,
from its own stored corrections, before the next one starts.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.plans.ingest import LISTING_SCHEMA, REPLAY, Warehouse, ingest_contents, outcome_schema, read_or_empty, written_runs
from dropwise.session import stored

QUARANTINE_SCHEMA = "source_file string, line_no bigint, dataset string, reason string, errors array<string>, run string"


def _released(warehouse: Warehouse) -> str:
    return os.path.join(warehouse.root, "_released")


def _corrections(warehouse: Warehouse) -> str:
    return os.path.join(warehouse.root, "_corrections")


def quarantined(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The rows that are in quarantine now."""
    rows = read_or_empty(spark, warehouse.quarantine, QUARANTINE_SCHEMA)
    released = read_or_empty(spark, _released(warehouse), "source_file string, held_by string")
    return rows.join(released.withColumnRenamed("held_by", "run"), ["source_file", "run"], "left_anti")


def _finish(spark: SparkSession, warehouse: Warehouse, run: str) -> None:
    """Ingest a replay's stored corrections and release the rows that they replace."""
    ingest_contents(spark.read.parquet(f"{_corrections(warehouse)}/run={run}"), warehouse, run)
    runs = read_or_empty(spark, warehouse.runs, f"{outcome_schema()}, run string")
    written = runs.where((F.col("run") == run) & (F.col("outcome") == "written")).select("path")
    held = quarantined(spark, warehouse).select(F.col("source_file").alias("path"), "run").distinct()
    again = held.where(F.col("run") == run).select("path")
    gone = held.where(F.col("run") != run).join(written.unionByName(again), "path", "left_semi")
    gone.select(F.col("path").alias("source_file"), F.col("run").alias("held_by")).write.mode("overwrite").parquet(f"{_released(warehouse)}/run={run}")


def untried(sent: DataFrame, held: DataFrame, started: DataFrame) -> DataFrame:
    """The corrections of ``held`` files among ``sent`` ones whose version no run has started on.

    They are found by path and time and stored as such first. That list is small, so the
    files' contents stay where they are, however many files earlier runs took.
    """
    versions = sent.select("path", "sent_at").join(held.select("path"), "path", "left_semi")
    taken = started.select("path", F.col("modified_at").alias("sent_at"))
    new = stored(versions.join(taken, ["path", "sent_at"], "left_anti"), "untried")
    return sent.join(new, (sent["path"] == new["path"]) & sent["sent_at"].eqNullSafe(new["sent_at"]), "left_semi")


def stopped_replays(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Replays that stored their corrections but didn't come to an end, the oldest first."""
    return sorted(written_runs(spark, _corrections(warehouse)) - written_runs(spark, _released(warehouse)))


def replay_quarantine(sent: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ingest the corrections among ``sent`` files; what became of each quarantined file.

    A correction that passes takes its file out of quarantine. One that is
    rejected with rows puts these in place of the old ones; without rows, the
    old ones stay. A correction is tried once. Replays that stopped are finished first, and
    their files are listed too.
    """
    spark = sent.sparkSession
    stopped = stopped_replays(spark, warehouse)
    before = quarantined(spark, warehouse).where(~F.col("run").isin(stopped))
    held = stored(
        before.groupBy(F.col("source_file").alias("path"), "dataset", "run").agg(F.count(F.lit(1)).alias("rows")),
        "quarantined",
    )
    for run in stopped:
        _finish(spark, warehouse, run)
    started = read_or_empty(spark, warehouse.started, f"{LISTING_SCHEMA}, run string")
    corrections = sent.join(held.select("path"), "path", "left_semi")
    new = untried(sent, held, started)
    # Names sort by time, so that stopped replays are finished in order.
    run = f"{REPLAY}{time.time_ns():020}-{uuid.uuid4().hex}"
    new.write.parquet(f"{_corrections(warehouse)}/run={run}")
    _finish(spark, warehouse, run)
    runs = read_or_empty(spark, warehouse.runs, f"{outcome_schema()}, run string")

    # The verdict on the version that was sent, from this replay or an earlier one.
    started = read_or_empty(spark, warehouse.started, f"{LISTING_SCHEMA}, run string")
    tried = started.select("path", F.col("modified_at").alias("sent_at"), "run").join(corrections.select("path", "sent_at"), ["path", "sent_at"], "left_semi")
    verdicts = tried.join(runs, ["path", "run"]).select("path", "outcome", "reason", "rows_written")
    return (
        held.groupBy("path", "dataset")
        .agg(F.sum("rows").alias("rows_quarantined"))
        .join(verdicts, "path", "left")
        .select("path", "dataset", F.coalesce("outcome", F.lit("waiting")).alias("state"), "reason", "rows_quarantined",
                F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"))
    )
