"""Whole-file acceptance and the reports on rejected files.

A landed file is the unit of acceptance: one bad row or a wrong header rejects
the entire file, and files are judged independently of their drop. The gate is
one row per dataset file, computed from the file listing plus one partial
aggregation per raw table (rows and invalid rows per file). Accepted rows are
then a join of a raw table with the stored verdicts on its files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.contract import DATASETS, READABLE_EXTENSIONS
from dropwise.functions import paths
from dropwise.functions.cache import session_cached
from dropwise.operators.checks import all_errors
from dropwise.session import stored
from dropwise.sources.landing import dataset_files, file_row_counts, with_header_check
from dropwise.sources.tables import Tables

# Rows per chunk when an error report is assembled piecewise (see error_report).
REPORT_CHUNK_LINES = 4096

FIRST_ERRORS = 10


@session_cached
def gate_reason() -> Column:
    """Why a file is rejected, first match wins; null when it passes."""
    return (
        F.when(~F.col("extension").isin(*READABLE_EXTENSIONS), F.lit("unsupported"))
        .when(F.col("head_text").isNull(), F.lit("unreadable"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(~F.coalesce(F.col("ok"), F.lit(False)), F.lit("header"))
        .when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit("no rows"))
        .when(F.col("invalid_rows") > 0, F.lit("invalid rows"))
    )


def gated_files(
    tables: Tables, files: DataFrame | None = None, datasets: tuple[str, ...] = DATASETS
) -> DataFrame:
    """Every dataset file with its drop, row counts, reason and passed flag.

    ``files`` optionally restricts the gate to some landed files (a stream's
    micro-batch, one drop folder, the pending files of a run): rows of other
    files are skipped before any rule is evaluated. By default the gate
    covers all of ``landing_files``, and the files of all ``datasets``.
    """
    listing = tables.landing_files if files is None else files
    df = with_header_check(dataset_files(listing).where(F.col("dataset").isin(*datasets)))
    only = None if files is None else df.select("path")
    counts = file_row_counts(tables, with_invalid=True, only_files=only, datasets=datasets)
    joined = df.join(
        counts,
        (df["path"] == counts["source_file"]) & (df["dataset"] == counts["dataset"]),
        "left",
    ).select(df["*"], counts["rows"], counts["invalid_rows"])
    return (
        joined.select(
            "path",
            "dataset",
            "extension",
            "size_bytes",
            "modified_at",
            *paths.drop_columns("path"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("invalid_rows"), F.lit(0)).cast("bigint").alias("invalid_rows"),
            "ok",
            "head_text",
        )
        .withColumn("reason", gate_reason())
        .withColumn("passed", F.col("reason").isNull())
        .drop("head_text")
    )


def gated_contents(tables: Tables, files: DataFrame, records: DataFrame) -> DataFrame:
    """``gated_files`` for files read whole from their bytes.

    ``records`` comes from ``sources.files.read_records``; what it says about a
    file's header and readability counts, instead of a look at the file's head.
    """
    about = records.where(F.col("line_no").isNull()).select(F.col("source_file").alias("path"), "problem", "header_ok")
    counts = file_row_counts(tables, with_invalid=True).select(F.col("source_file").alias("path"), "rows", "invalid_rows")
    return (
        dataset_files(files)
        .join(about, "path", "left")
        .join(counts, "path", "left")
        .select(
            "path", "dataset", "extension", "size_bytes", "modified_at", *paths.drop_columns("path"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("invalid_rows", F.lit(0)).cast("bigint").alias("invalid_rows"),
            F.col("header_ok").alias("ok"),
            F.when(~F.col("extension").isin(*READABLE_EXTENSIONS), F.lit("unsupported"))
            .when(F.col("size_bytes") == 0, F.lit("empty"))
            .when(F.col("problem").isNotNull(), F.lit("unreadable"))
            .when(~F.col("header_ok"), F.lit("header"))
            .when(F.coalesce("rows", F.lit(0)) == 0, F.lit("no rows"))
            .when(F.col("invalid_rows") > 0, F.lit("invalid rows"))
            .alias("reason"),
        )
        .withColumn("passed", F.col("reason").isNull())
    )


def file_gate(tables: Tables) -> DataFrame:
    """Accept or reject every landed dataset file as a whole."""
    return gated_files(tables).select("path", "dataset", "folder", "passed", "reason")


def judged(tables: Tables, *datasets: str, files: DataFrame | None = None) -> DataFrame:
    """The gate's verdicts on the files of some datasets (default: all five).

    Verdicts kept from earlier runs (``tables.verdicts``) are taken as they
    are. Otherwise the files are judged now, once, and the verdicts stored, so
    that every join with them knows their size.
    """
    datasets = datasets or DATASETS
    if tables.verdicts is not None and files is None:
        return tables.verdicts.where(F.col("dataset").isin(*datasets))
    return stored(gated_files(tables, files, datasets), "verdicts")


def accepted_rows(tables: Tables, dataset: str, gate: DataFrame | None = None) -> DataFrame:
    """Raw rows of ``dataset`` from files passing the gate, with their drop.

    Adds feed, ingest_date and ingest_hour of the row's file. ``gate`` holds
    stored verdicts (see ``judged``), one row per file.
    """
    gate = judged(tables, dataset) if gate is None else gate
    passing = gate.where(F.col("passed") & (F.col("dataset") == dataset)).select(
        F.col("path").alias("source_file"), "feed", "ingest_date", "ingest_hour"
    )
    return tables.raw(dataset).join(passing, "source_file", "inner")


def _render_value(value: Column) -> Column:
    """A raw value as the reports print it: the text, or nan when missing."""
    return F.coalesce(value, F.lit("nan"))


def rejected_errors(tables: Tables, reason: str = "invalid rows", gate: DataFrame | None = None) -> DataFrame:
    """Long-form errors of rows in files rejected for the given reason.

    Each raw table is first cut down to the rejected files (a join with a
    per-file table), so rules are evaluated on those rows only.
    """
    from dropwise.operators.checks import dataset_errors

    gate = judged(tables) if gate is None else gate
    parts = []
    for ds in DATASETS:
        rejected = gate.where((F.col("reason") == reason) & (F.col("dataset") == ds)).select(
            F.col("path").alias("source_file")
        )
        rows = tables.raw(ds).join(rejected, "source_file", "left_semi")
        parts.append(dataset_errors(rows, ds))
    return reduce(DataFrame.unionByName, parts)


def error_report(tables: Tables, gate: DataFrame | None = None) -> DataFrame:
    """Human-readable report of each file rejected for invalid rows.

    Assembled in three aggregation levels (row, chunk of lines, file), so a
    file with millions of bad rows is built by many tasks and only the final
    concatenation of chunk texts happens per file.
    """
    gate = judged(tables) if gate is None else gate
    return error_report_from(rejected_errors(tables, "invalid rows", gate))


def error_report_from(errs: DataFrame) -> DataFrame:
    """The error report of each file from its long-form errors (see error_report)."""
    item = F.format_string('  - %s: "%s" %s.', F.col("field"), _render_value(F.col("value")), F.col("message"))
    per_row = (
        errs.groupBy("source_file", "line_no")
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.array_sort(F.collect_list(F.struct(F.col("pos"), item.alias("item")))).alias("items"),
        )
        .select(
            "source_file",
            "line_no",
            "errors",
            F.concat(
                F.lit("\nRow ("), F.col("line_no").cast("string"), F.lit(")\n"),
                F.array_join(F.col("items.item"), "\n"),
            ).alias("text"),
        )
    )
    per_chunk = (
        per_row.withColumn("chunk", F.floor(F.col("line_no") / REPORT_CHUNK_LINES))
        .groupBy("source_file", "chunk")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("errors").alias("errors"),
            F.array_join(
                F.array_sort(F.collect_list(F.struct("line_no", "text"))).getField("text"), "\n"
            ).alias("text"),
        )
    )
    return (
        per_chunk.groupBy("source_file")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("errors").cast("bigint").alias("errors"),
            F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "text"))).getField("text"), "\n").alias(
                "report"
            ),
        )
        .select(F.col("source_file").alias("path"), "rows", "errors", "report")
    )


def first_errors(errs: DataFrame, k: int = FIRST_ERRORS) -> DataFrame:
    """The first ``k`` errors of each file by (line_no, contract position).

    A rank filter over a window; Spark applies the limit per group before the
    shuffle as well as after it, so no file ships more than k rows per task.
    """
    w = Window.partitionBy("source_file").orderBy("line_no", "pos")
    line = F.format_string(
        'Row (%d) %s: "%s" %s', F.col("line_no"), F.col("field"), _render_value(F.col("value")), F.col("message")
    )
    ranked = errs.select("source_file", "line_no", "pos", line.alias("line")).withColumn(
        "rn", F.row_number().over(w)
    )
    return (
        ranked.where(F.col("rn") <= k)
        .groupBy("source_file")
        .agg(F.array_sort(F.collect_list(F.struct("rn", "line"))).getField("line").alias("first_errors"))
    )


def rejection_alerts(tables: Tables, gate: DataFrame | None = None) -> DataFrame:
    """One alert per rejected file: subject, reason, error count, first errors.

    Errors are stored, as they are both counted and ranked.
    """
    gate = judged(tables) if gate is None else gate
    return rejection_alerts_from(gate, stored(rejected_errors(tables, "invalid rows", gate), "errors"))


def rejection_alerts_from(gate: DataFrame, errs: DataFrame) -> DataFrame:
    """Alerts from per-file verdicts and the long-form errors of rejected files."""
    rejected = gate.where(~F.col("passed")).select("path", "reason")
    counts = errs.groupBy("source_file").agg(F.count(F.lit(1)).alias("errors"))
    firsts = first_errors(errs)
    return (
        rejected.join(counts, rejected["path"] == counts["source_file"], "left")
        .drop("source_file")
        .join(firsts, rejected["path"] == firsts["source_file"], "left")
        .select(
            F.col("path").alias("subject"),
            "reason",
            F.coalesce(F.col("errors"), F.lit(0)).cast("bigint").alias("errors"),
            F.coalesce(F.col("first_errors"), F.array().cast("array<string>")).alias("first_errors"),
        )
    )


def rejection_reasons(tables: Tables) -> DataFrame:
    """How often each field breaks each rule, per dataset and drop date.

    Errors are counted per file first; only those counts meet the listing.
    """
    errs = all_errors(tables)
    per_file = errs.groupBy("source_file", "dataset", "field", "message").agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("source_file", "line_no").alias("rows")
    )
    drops = dataset_files(tables.landing_files).select(
        F.col("path").alias("source_file"), "dataset", paths.drop_date("path").alias("ingest_date")
    ).distinct()
    return (
        per_file.join(drops, ["source_file", "dataset"], "left")
        .groupBy("dataset", "ingest_date", "field", "message")
        .agg(F.sum("errors").alias("errors"), F.sum("rows").alias("rows"), F.count("source_file").alias("files"))
    )


def rejected_rows(tables: Tables, gate: DataFrame) -> DataFrame:
    """Every row of files rejected for content, with its errors as an array of structs."""
    from dropwise.operators.checks import error_array

    parts = []
    for ds in DATASETS:
        rejected = gate.where(
            (F.col("dataset") == ds) & F.col("reason").isin("header", "invalid rows")
        ).select(F.col("path").alias("source_file"), "dataset", "reason")
        rows = tables.raw(ds).join(rejected, "source_file", "inner")
        parts.append(rows.select("source_file", "line_no", "dataset", "reason", error_array(ds).alias("errors")))
    return reduce(DataFrame.unionByName, parts)


def quarantine_rows(tables: Tables, gate: DataFrame | None = None) -> DataFrame:
    """Every row of files rejected for content, with its errors in contract order."""
    return quarantine_rows_from(rejected_rows(tables, judged(tables) if gate is None else gate))


def quarantine_rows_from(rejected: DataFrame) -> DataFrame:
    """Quarantined rows from rejected ones (see rejected_rows)."""
    return rejected.withColumn("errors", F.transform("errors", lambda e: F.concat(e["field"], F.lit(": "), e["message"])))


def drop_completeness(tables: Tables, gate: DataFrame | None = None) -> DataFrame:
    """Per drop folder: datasets arrived, passed and missing, and completeness."""
    gate = gated_files(tables) if gate is None else gate
    all_five = F.array(*[F.lit(d) for d in DATASETS])
    return (
        gate.groupBy("folder")
        .agg(
            F.first("feed").alias("feed"),
            F.first("ingest_date").alias("ingest_date"),
            F.first("ingest_hour").alias("ingest_hour"),
            F.array_sort(F.collect_set("dataset")).alias("arrived"),
            F.array_sort(F.collect_set(F.when(F.col("passed"), F.col("dataset")))).alias("passed"),
        )
        .withColumn("missing", F.array_sort(F.array_except(all_five, F.col("arrived"))))
        .withColumn("complete", F.size("passed") == len(DATASETS))
        .select("folder", "feed", "ingest_date", "ingest_hour", "arrived", "passed", "missing", "complete")
    )

