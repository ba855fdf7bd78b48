"""Continuous ingestion with Structured Streaming.

The stream is the landing area's file listing: each new listing row is a newly
landed file. Every micro-batch runs the batch jobs on its files through
``foreachBatch``, and writes its results to a partition named after the batch
id, overwriting it. A batch replayed after a restart therefore rewrites the
same partition, and the stream's checkpoint makes each listed file part of
exactly one committed batch, so nothing is written or alerted twice.

Results are read back as the fold of all batch partitions: the union of the
per-batch alerts or outcomes, or the maximum of the per-batch last-transfer
dates, which no batch order or late file can lower and which is itself stored
now and then. There is no watermark:
a file landing days late in an old folder is processed like any other, with
its own folder's date.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators import gate as gate_ops
from dropwise.operators.churn import last_transfer_of
from dropwise.operators.typed import typed
from dropwise.plans.ingest import (
    OUTCOME_COLUMNS,
    Warehouse,
    finish_stopped_runs,
    ingest_contents,
    read_or_empty,
    run_ingestion,
)
from dropwise.operators.ledger import pending_files
from dropwise.plans.current_profiles import CurrentProfiles
from dropwise.plans.revenue import StoredRevenue
from dropwise.session import matching_paths
from dropwise.sources.tables import Tables

LANDING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp, head_text string"


CONTENT_SCHEMA = "path string, sent_at timestamp, content binary"


def landing_stream(
    spark: SparkSession, listing: str, max_files_per_trigger: int | None = None, schema: str = LANDING_SCHEMA
) -> DataFrame:
    """Stream of newly listed landed files from Parquet listing parts.

    ``listing`` is a folder that receives listing parts, or one listing file.
    With CONTENT_SCHEMA the parts hold whole files instead.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(listing)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(path) and store.getFileStatus(path).isFile():
        folder, name = os.path.split(listing)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(listing)


def with_clock(stream: DataFrame) -> DataFrame:
    """A listing stream with rows without a path that arrive each second.

    A running stream otherwise has no batch until the next file lands, and
    files that it holds back would wait for that one.
    """
    spark = stream.sparkSession
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return stream.unionByName(ticks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema]))


@dataclass(frozen=True)
class StreamDirs:
    """The checkpoint and output folders of one continuous job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")

    def output(self, name: str) -> str:
        return os.path.join(self.root, name)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite this batch's partition, so a replayed batch leaves no duplicate."""
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def _run(stream: DataFrame, fn, dirs: StreamDirs, available_now: bool = True, name: str = "batch", every: str = "1 minute"):
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", os.path.join(dirs.checkpoint, name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- last transfer per sender --------------------------------------------------

LAST_TRANSFER_SCHEMA = "customer_id string, last_transfer_date date"
# After so many batches the state is folded into one table.
FOLDED_BATCHES = 100


def last_transfer_batch(tables: Tables, files: DataFrame) -> DataFrame:
    """Per-sender latest date over the accepted transfer files of one batch."""
    files = files.where(F.col("path").isNotNull())
    tables = tables.for_files(files)
    gate = gate_ops.judged(tables, "transactions", files=files)
    rows = typed(gate_ops.accepted_rows(tables, "transactions", gate), "transactions")
    return last_transfer_of(rows)


def stream_last_transfer(tables: Tables, listing: str, dirs: StreamDirs, **opts):
    """Keep per-sender last transfer dates as transfer files land.

    Every FOLDED_BATCHES batches the state is written as a whole, beside the
    earlier ones, so that reading it costs the same however long the stream
    has run.
    """
    spark, out = tables.spark, dirs.output("last_transfer")

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(last_transfer_batch(tables.reopened(), batch), out, batch_id)
        if (batch_id + 1) % FOLDED_BATCHES == 0:
            state = _last_transfer_upto(spark, dirs, batch_id)
            state.write.mode("overwrite").parquet(_folds(dirs, batch_id))

    return _run(landing_stream(tables.spark, listing, opts.get("max_files_per_trigger")), each, dirs,
                opts.get("available_now", True), "last_transfer")


def _folds(dirs: StreamDirs, upto: int | str) -> str:
    """Where the state after a batch is kept as a whole."""
    return os.path.join(dirs.output("last_transfer_folds"), f"upto={upto}")


def _last_transfer_upto(spark: SparkSession, dirs: StreamDirs, batch: int) -> DataFrame:
    """The state after a batch: the newest complete fold before it, and the batches since then."""
    folds = {int(p.split("/")[-2].removeprefix("upto=")): os.path.dirname(p) for p in matching_paths(spark, f"{_folds(dirs, '*')}/_SUCCESS")}
    fold = max((n for n in folds if n < batch), default=-1)
    batches = {int(p.rsplit("=", 1)[1]): p for p in matching_paths(spark, f"{dirs.output('last_transfer')}/batch=*")}
    parts = [p for n, p in batches.items() if fold < n <= batch] + [p for n, p in folds.items() if n == fold]
    rows = spark.read.schema(LAST_TRANSFER_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], LAST_TRANSFER_SCHEMA)
    return rows.groupBy("customer_id").agg(F.max("last_transfer_date").alias("last_transfer_date"))


def read_last_transfer(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """The current last transfer date of every sender."""
    return _last_transfer_upto(spark, dirs, 1 << 62)


# --- rejection alerts ----------------------------------------------------------

ALERT_SCHEMA = "subject string, reason string, errors bigint, first_errors array<string>, batch bigint"


def stream_rejection_alerts(tables: Tables, listing: str, dirs: StreamDirs, **opts):
    """Raise one alert per rejected file as files land."""
    out = dirs.output("alerts")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch_tables = tables.reopened().for_files(batch)
        gate = gate_ops.judged(batch_tables, files=batch)
        _write_batch(gate_ops.rejection_alerts(batch_tables, gate), out, batch_id)

    return _run(landing_stream(tables.spark, listing, opts.get("max_files_per_trigger")), each, dirs,
                opts.get("available_now", True), "alerts")


def read_alerts(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    return read_or_empty(spark, dirs.output("alerts"), ALERT_SCHEMA).drop("batch")


# --- ingestion -----------------------------------------------------------------

WAITING_SCHEMA = LANDING_SCHEMA + ", batch bigint"


def stream_ingest(
    tables: Tables,
    listing: str,
    dirs: StreamDirs,
    warehouse: Warehouse,
    earlier_ledger: DataFrame | None = None,
    settle_seconds: float = 1.0,
    **opts,
):
    """Ingest each dataset file once it has settled, as files land.

    A listed file modified less than ``settle_seconds`` before the batch runs
    is held in a waiting table. Each later batch takes the settled ones among
    them; a running stream has a batch at least ``every`` interval ("1 minute"
    unless given), whether files land or not, and each start has one too.
    ``earlier_ledger`` says which drops were done before the stream; from then
    on files are followed by their path, so a file never hides another one of
    its drop.
    """
    spark = tables.spark
    waiting_path = dirs.output("waiting")

    def take(candidates: DataFrame, run: str) -> DataFrame:
        """Ingest the settled candidates that no other run took; returns the others."""
        cutoff = F.lit(dt.datetime.now(dt.timezone.utc) - dt.timedelta(seconds=settle_seconds))
        settled = candidates.where(F.col("modified_at") <= cutoff)
        if earlier_ledger is not None:
            todo = pending_files(settled, earlier_ledger).where(F.col("action").isin("new", "resume"))
            settled = settled.join(todo.select("path"), "path", "left_semi")
        taken = read_or_empty(spark, warehouse.started, "path string, run string").where(F.col("run") != run)
        settled = settled.join(taken.select("path"), "path", "left_anti")
        run_ingestion(tables.reopened(), settled, warehouse, opts.get("mask_seed"), run=run)
        return candidates.where(F.col("modified_at") > cutoff)

    def held(before: int) -> tuple[int, DataFrame]:
        """The files held by the last batch before a batch, and that batch."""
        waiting = read_or_empty(spark, waiting_path, WAITING_SCHEMA).where(F.col("batch") < before)
        # A batch that held nothing back left a row without a path.
        last = waiting.agg(F.max("batch")).first()[0]
        last = -1 if last is None else last
        return last, waiting.where((F.col("batch") == last) & F.col("path").isNotNull()).drop("batch")

    def each(batch: DataFrame, batch_id: int) -> None:
        _, earlier = held(batch_id)
        candidates = batch.where(F.col("path").isNotNull()).unionByName(earlier).dropDuplicates(["path"])
        if candidates.isEmpty():
            return
        waits = take(candidates, f"batch-{batch_id}")
        if waits.isEmpty():
            waits = spark.createDataFrame([(None,) * len(waits.columns)], waits.schema)
        _write_batch(waits, waiting_path, batch_id)

    finish_stopped_runs(tables.reopened(), warehouse, opts.get("mask_seed"))
    last, files = held(1 << 62)
    if not files.isEmpty():
        # A name of its own for each start; files taken here are skipped by later batches.
        take(files, f"held-{last}-{uuid.uuid4().hex}")
    available_now = opts.get("available_now", True)
    listed = landing_stream(spark, listing, opts.get("max_files_per_trigger"))
    # Which sources a stream has is fixed by its checkpoint, so both kinds have the clock.
    return _run(with_clock(listed), each, dirs, available_now, "ingest", opts.get("every", "1 minute"))


def watch_landing(
    spark: SparkSession, contents: str, dirs: StreamDirs, warehouse: Warehouse, *derived: CurrentProfiles | StoredRevenue, **opts
):
    """Ingest whole files from their bytes as they arrive.

    ``contents`` receives Parquet parts of path, sent_at and content. A batch
    is one run of ingestion, named after the batch, so a restart repeats it in
    place. The ``derived`` tables are brought up to date after each batch.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        tables, outcomes = ingest_contents(batch, warehouse, run=f"batch-{batch_id}")
        for table in derived:
            table.upsert(tables, outcomes)

    stream = landing_stream(spark, contents, opts.get("max_files_per_trigger"), CONTENT_SCHEMA)
    return _run(stream, each, dirs, opts.get("available_now", True), "contents")


def read_outcomes(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per-file rows of every run the stream made."""
    from dropwise.plans.ingest import outcome_schema

    schema = outcome_schema() + ", folder string, passed boolean, run string"
    return read_or_empty(spark, warehouse.runs, schema).select(*OUTCOME_COLUMNS)
