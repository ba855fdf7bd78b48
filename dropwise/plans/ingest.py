"""Batch ingestion of landed files into partitioned dataset tables.

One run takes a set of landed files and, as Spark jobs:

1. gates them as whole files (``operators.gate``) and writes the per-file
   outcome table of the run, which every later step reads instead of
   recomputing the gate;
2. writes the accepted rows of each dataset, typed and enriched (and loan
   reasons optionally masked), partitioned by feed, ingest date and hour,
   replacing only the partitions of the drops being written;
3. writes the error rows, error reports, quarantined rows and one alert per
   rejected file;
4. appends one ledger record per file, last, once everything else is written.

A run's file set is stored under the run's name before anything else, and
its reports, alerts and ledger records go to partitions of that name. If a run
stops, the next one first finishes it with the same files and rewrites the same
partitions, however many files have landed since; so nothing is written or
alerted twice. A data partition is rewritten with the rows of this run's files
in place of their old ones; rows of other files in it stay.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dropwise.contract import DATASETS
from dropwise.functions import paths
from dropwise.operators import gate as gate_ops
from dropwise.operators.enrich import enrich_dataset
from dropwise.operators.ledger import LEDGER_COLUMNS, pending_files
from dropwise.operators.masking import mask_drop_rows
from dropwise.operators.typed import typed
from dropwise.session import matching_paths, new_work_dir, stored
from dropwise.sources.files import write_landed_tables
from dropwise.sources.landing import dataset_files
from dropwise.sources.tables import Tables

# How the names of runs begin that replay quarantined files.
REPLAY = "replay-"

PARTITION_COLUMNS = ["feed", "ingest_date", "ingest_hour"]

OUTCOME_COLUMNS = [
    "path", "dataset", "feed", "ingest_date", "ingest_hour", "outcome", "reason", "rows_read", "rows_invalid",
    "rows_written",
]


@dataclass(frozen=True)
class Warehouse:
    """Where a landing area's ingested tables, reports and ledger live."""

    root: str

    def table(self, dataset: str) -> str:
        return os.path.join(self.root, dataset)

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "_ledger")

    @property
    def started(self) -> str:
        return os.path.join(self.root, "_started")

    @property
    def runs(self) -> str:
        return os.path.join(self.root, "_runs")

    @property
    def alerts(self) -> str:
        return os.path.join(self.root, "_alerts")

    @property
    def error_reports(self) -> str:
        return os.path.join(self.root, "_error_reports")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "_quarantine")

    @property
    def error_rows(self) -> str:
        return os.path.join(self.root, "_error_rows")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def written_runs(spark: SparkSession, table: str) -> set[str]:
    """Runs whose part of a table is complete.

    Spark creates a part's folder first and its _SUCCESS file last.
    """
    return {path.split("/")[-2].removeprefix("run=") for path in matching_paths(spark, f"{table}/run=*/_SUCCESS")}


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or an empty one of ``schema`` if nothing was written yet."""
    if _exists(spark, path):
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException:
            pass
    return spark.createDataFrame([], schema)


ERROR_ROW_SCHEMA = (
    "source_file string, line_no bigint, dataset string, pos int, field string, value string, message string"
)

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp, head_text string"

LEDGER_SCHEMA = "folder string, dataset string, valid boolean, saved boolean, recorded_at timestamp"


def current_ledger(spark: SparkSession, warehouse: Warehouse, earlier: DataFrame | None = None) -> DataFrame:
    """All ledger records: ``earlier`` ones (another store) plus this warehouse's."""
    own = read_or_empty(spark, warehouse.ledger, LEDGER_SCHEMA).select(*LEDGER_COLUMNS)
    if earlier is None:
        return own
    return earlier.select(*LEDGER_COLUMNS).unionByName(own)


def file_outcomes(gate: DataFrame) -> DataFrame:
    """Per-file run rows from gate rows."""
    return gate.select(
        "path",
        "dataset",
        "folder",
        "feed",
        "ingest_date",
        "ingest_hour",
        "passed",
        F.when(F.col("passed"), F.lit("written")).otherwise(F.lit("rejected")).alias("outcome"),
        "reason",
        F.col("rows").alias("rows_read"),
        F.col("invalid_rows").alias("rows_invalid"),
        F.when(F.col("passed"), F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_written"),
    )


def pending_listing(tables: Tables, ledger: DataFrame) -> DataFrame:
    """Landed files that a run must process: new ones and resumed ones."""
    todo = pending_files(tables.landing_files, ledger).where(F.col("action").isin("new", "resume"))
    return tables.landing_files.join(todo.select("path"), "path", "left_semi")


def backfill_outcomes(tables: Tables, ledger: DataFrame) -> DataFrame:
    """The per-file rows a backfill produces, computed without writing anything."""
    return file_outcomes(gate_ops.gated_files(tables, pending_listing(tables, ledger))).select(*OUTCOME_COLUMNS)


def finish_stopped_runs(tables: Tables, warehouse: Warehouse, mask_seed: int | None = None) -> list[DataFrame]:
    """Complete the runs that stopped, each with its own files; their per-file rows."""
    nothing = tables.spark.createDataFrame([], LISTING_SCHEMA)
    return [run_ingestion(tables, nothing, warehouse, mask_seed, run=run) for run in unfinished_runs(tables.spark, warehouse)]


def unfinished_runs(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Runs whose file set was stored but whose ledger records weren't, or not all of them.

    Replays of corrected files finish themselves: only they have the contents.
    """
    runs = written_runs(spark, warehouse.started) - written_runs(spark, warehouse.ledger)
    return sorted(r for r in runs if not r.startswith(REPLAY))


def concurrently(actions: list) -> list:
    """Run independent Spark actions from several threads, so their jobs share
    the cluster instead of queueing one after another; results in order."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        return list(pool.map(lambda a: a(), actions))


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_accepted(
    tables: Tables, outcomes: DataFrame, warehouse: Warehouse, mask_seed: int | None = None
) -> dict[str, int]:
    """Write each dataset's accepted rows; returns rows written per dataset.

    The counts are observed while the rows are written, with no second scan.
    Rows that other files wrote to the same partitions stay; a file that was
    written before and is rejected now loses its rows.
    """
    spark = tables.spark
    found = {r["dataset"]: r["any"] for r in outcomes.groupBy("dataset").agg(F.bool_or("passed").alias("any")).collect()}
    there = {ds for ds in found if _exists(spark, warehouse.table(ds))}

    def write_one(ds: str) -> int:
        files = outcomes.where(F.col("dataset") == ds).select(F.col("path").alias("source_file"), "passed", *PARTITION_COLUMNS)
        passing = files.where("passed").drop("passed")
        rows = tables.raw(ds).join(passing, "source_file", "inner")
        out = enrich_dataset(typed(rows, ds), ds)
        if ds == "loans" and mask_seed is not None:
            out = mask_drop_rows(out, mask_seed)
        seen = Observation(f"written_{ds}")
        new = out.observe(seen, F.count(F.lit(1)).alias("rows"))
        if ds not in there:
            _overwrite_partitions(new, warehouse.table(ds), PARTITION_COLUMNS)
            return seen.get["rows"]
        old = spark.read.schema(out.schema).parquet(warehouse.table(ds)).withColumn("_file", F.col("_metadata.file_path"))
        old = rows_of_drops(old, files)
        kept = old.join(files.select("source_file"), "source_file", "left_anti")
        # The partitions that hold these rows are about to be replaced.
        path = new_work_dir(spark, f"kept-{ds}")
        kept.drop("_file").write.parquet(path)
        kept = spark.read.schema(out.schema).parquet(path)
        _empty_partitions(old, kept.select("source_file", *PARTITION_COLUMNS).unionByName(passing))
        _overwrite_partitions(new.unionByName(kept), warehouse.table(ds), PARTITION_COLUMNS)
        return seen.get["rows"]

    todo = [ds for ds in DATASETS if found.get(ds) or ds in there]
    written = dict(zip(todo, concurrently([lambda ds=ds: write_one(ds) for ds in todo])))
    return {ds: n for ds, n in written.items() if found[ds]}


def rows_of_drops(table: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of a dataset table in the partitions of some files' drops.

    Spark prunes partitions by a join with equal keys, but not with keys that
    may be null. Drops without a feed, date or hour are therefore looked up
    apart, in the partitions that lack one.
    """
    drops = files.select(*PARTITION_COLUMNS).distinct()
    lacking = reduce(Column.__or__, [F.col(c).isNull() for c in PARTITION_COLUMNS])
    dated = table.join(drops.where(~lacking), PARTITION_COLUMNS, "left_semi").select(*table.columns)
    table, drops = table.where(lacking), drops.where(lacking)
    same = reduce(Column.__and__, [table[c].eqNullSafe(drops[c]) for c in PARTITION_COLUMNS])
    return dated.unionByName(table.join(drops, same, "left_semi"))


def _empty_partitions(old: DataFrame, staying: DataFrame) -> None:
    """Overwrite with no rows the partitions of ``old`` that have none in ``staying``.

    Only re-processed drops whose files are all rejected now have such
    partitions; a dynamic overwrite leaves them as they are.
    """
    same = reduce(Column.__and__, [F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}")) for c in PARTITION_COLUMNS])
    gone = old.alias("o").join(staying.select(*PARTITION_COLUMNS).distinct().alias("s"), same, "left_anti")
    folders = gone.select(F.regexp_replace("_file", "/[^/]*$", "").alias("folder")).distinct().collect()
    for r in folders:
        # File paths of the metadata column are URIs.
        folder = old.sparkSession.sparkContext._jvm.java.net.URI(r["folder"]).getPath() if "%" in r["folder"] else r["folder"]
        old.drop("_file", *PARTITION_COLUMNS).limit(0).write.mode("overwrite").parquet(folder)


def write_reports(tables: Tables, outcomes: DataFrame, warehouse: Warehouse, run: str) -> None:
    """Error rows, error reports, quarantined rows and alerts of the run's rejected files.

    Rules are evaluated on rejected files' rows only, in one pass that stores each row with its
    errors. The quarantined rows and the long-form errors are taken from there, and the reports
    and alerts from the written errors.
    """
    tag = F.lit(run).alias("run")
    rejected = outcomes.where(~F.col("passed"))
    rows = stored(gate_ops.rejected_rows(tables.for_files(rejected), outcomes), "rejected-rows")
    errs = rows.where(F.col("reason") == "invalid rows").select("source_file", "line_no", "dataset", F.inline("errors"))
    _overwrite_partitions(errs.select("*", tag), warehouse.error_rows, ["run"])
    errs = read_or_empty(tables.spark, os.path.join(warehouse.error_rows, f"run={run}"), ERROR_ROW_SCHEMA)
    reports = gate_ops.error_report_from(errs).select("*", tag)
    alerts = gate_ops.rejection_alerts_from(outcomes, errs).select("*", tag)
    quarantined = gate_ops.quarantine_rows_from(rows).select("*", tag)
    concurrently([
        lambda: _overwrite_partitions(reports, warehouse.error_reports, ["run"]),
        lambda: _overwrite_partitions(alerts, warehouse.alerts, ["run"]),
        lambda: _overwrite_partitions(quarantined, warehouse.quarantine, ["run"]),
    ])


def append_ledger(outcomes: DataFrame, warehouse: Warehouse, run: str) -> None:
    """One record per file: validated, and saved when its rows were written."""
    records = outcomes.select(
        paths.folder("path").alias("folder"),
        "dataset",
        F.col("passed").alias("valid"),
        F.col("passed").alias("saved"),
        F.current_timestamp().alias("recorded_at"),
    )
    records.write.mode("overwrite").parquet(os.path.join(warehouse.ledger, f"run={run}"))


def run_ingestion(
    tables: Tables,
    files: DataFrame,
    warehouse: Warehouse,
    mask_seed: int | None = None,
    record: bool = True,
    run: str | None = None,
    judge: Callable[[Tables, DataFrame], DataFrame] = gate_ops.gated_files,
) -> DataFrame:
    """Ingest the given landed files; returns the run's per-file rows.

    ``files`` is a landing_files-shaped listing. It is stored under the name
    of the run, a new one unless ``run`` is given; with the name of a run that
    stopped, that run's stored files are taken instead. The per-file outcome
    table is written next and read back, so each later step reuses it.
    ``judge`` gives the verdicts on the files.
    """
    spark = tables.spark
    run = run or uuid.uuid4().hex
    file_set = os.path.join(warehouse.started, f"run={run}") if record else new_work_dir(spark, "file-set")
    if not _exists(spark, os.path.join(file_set, "_SUCCESS")):
        dataset_files(files).select("path", "size_bytes", "modified_at", "head_text").write.mode("overwrite").parquet(file_set)
    files = spark.read.schema(LISTING_SCHEMA).parquet(file_set)
    if files.isEmpty():
        if record:
            # Without records the run would count as stopped.
            spark.createDataFrame([], LEDGER_SCHEMA).write.mode("overwrite").parquet(os.path.join(warehouse.ledger, f"run={run}"))
        return spark.createDataFrame([], outcome_schema())
    tables = tables.for_files(files)
    outcomes_path = os.path.join(warehouse.runs, f"run={run}")
    file_outcomes(judge(tables, files)).write.mode("overwrite").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    written = write_accepted(tables, outcomes, warehouse, mask_seed)
    passed = outcomes.where(F.col("passed")).groupBy("dataset").agg(F.sum("rows_written").alias("rows"))
    expected = {r["dataset"]: r["rows"] for r in passed.collect()}
    if written != expected:
        raise RuntimeError(f"rows written {written} differ from the accepted files' rows {expected}")
    write_reports(tables, outcomes, warehouse, run)
    if record:
        append_ledger(outcomes, warehouse, run)
    return outcomes.select(*OUTCOME_COLUMNS)


def ingest_contents(contents: DataFrame, warehouse: Warehouse, run: str | None = None) -> tuple[Tables, DataFrame]:
    """Ingest whole files (path, sent_at, content; each path once) from their bytes.

    The bytes are parsed once, into raw tables of the run's own. Returns those
    tables and the per-file rows. Repeating a ``run`` with the same files
    writes the same partitions again.
    """
    spark = contents.sparkSession
    folder = new_work_dir(spark, "landed")
    records = write_landed_tables(contents, folder)
    tables = Tables.from_parquet(spark, folder)
    judge = lambda cut, files: gate_ops.gated_contents(cut, files, records)
    return tables, run_ingestion(tables, tables.landing_files, warehouse, run=run, judge=judge)


def with_kept_verdicts(tables: Tables, warehouse: Warehouse) -> Tables:
    """These tables with the verdicts that ingestion runs reached on their files.

    Analytics over them judge nothing again and cover the ingested files. Of a
    file that several runs took, the verdict written last counts.
    """
    schema = f"{outcome_schema()}, passed boolean"
    kept = read_or_empty(tables.spark, warehouse.runs, schema)
    if _exists(tables.spark, warehouse.runs):
        written = F.col("_metadata.file_modification_time")
        row = F.struct(*kept.columns)
        kept = kept.select("path", row.alias("v"), written.alias("at")).groupBy("path").agg(F.max_by("v", "at").alias("v")).select("v.*")
    return replace(tables, verdicts=stored(kept, "verdicts"))


def outcome_schema() -> str:
    return (
        "path string, dataset string, feed string, ingest_date date, ingest_hour int, outcome string, "
        "reason string, rows_read bigint, rows_invalid bigint, rows_written bigint"
    )


def ingest_backfill(
    tables: Tables, warehouse: Warehouse, earlier_ledger: DataFrame | None = None, mask_seed: int | None = None
) -> DataFrame:
    """Ingest every pending landed file (new, or validated but not saved).

    A run that stopped is finished first, with its own files.
    """
    spark = tables.spark
    done = finish_stopped_runs(tables, warehouse, mask_seed)
    ledger = current_ledger(spark, warehouse, earlier_ledger)
    pending = pending_listing(tables, ledger)
    if not pending.isEmpty():
        done.append(run_ingestion(tables, pending, warehouse, mask_seed))
    return reduce(DataFrame.unionByName, done) if done else spark.createDataFrame([], outcome_schema())


def smallest_drop_folder(landing_files: DataFrame) -> str | None:
    """The first drop folder, in binary text order, holding a dataset file."""
    row = dataset_files(landing_files).agg(F.min(paths.folder("path")).alias("f")).first()
    return None if row is None else row["f"]


def reprocess_drop(tables: Tables, warehouse: Warehouse, folder: str, mask_seed: int | None = None) -> DataFrame:
    """Re-ingest one drop folder whatever the ledger says; replaces its partitions."""
    listing = tables.landing_files.where(paths.folder("path") == F.lit(folder))
    return run_ingestion(tables, listing, warehouse, mask_seed)


def publish_partitions(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Write every accepted file, ignoring the ledger; rows written per partition."""
    outcomes = run_ingestion(tables, tables.landing_files, warehouse, record=False)
    return (
        outcomes.where(F.col("outcome") == "written")
        .groupBy("dataset", *PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("rows_written").cast("bigint").alias("rows"))
        .where(F.col("rows") > 0)
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Files, rejections and rows read, invalid and written per dataset and drop."""
    return outcomes.groupBy("dataset", *PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.sum("rows_read").cast("bigint").alias("rows_read"),
        F.sum("rows_invalid").cast("bigint").alias("rows_invalid"),
        F.sum("rows_written").cast("bigint").alias("rows_written"),
    )
