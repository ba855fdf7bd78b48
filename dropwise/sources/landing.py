"""Jobs over the landing area's file listing.

Everything here reads ``landing_files`` (one row per landed file) and, for the
read status, a per-file row count of the raw tables. The listing is metadata:
it grows with the number of files, not with their rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.contract import CONTRACTS, DATASETS, READABLE_EXTENSIONS
from dropwise.functions import paths
from dropwise.functions.cache import session_cached
from dropwise.session import stored
from dropwise.sources.tables import RAW_TABLE_OF, Tables

DELIMITERS = (",", "|", "\t", ";")  # candidates, in tie-break order


def dataset_files(landing_files: DataFrame) -> DataFrame:
    """Landed files whose lower-cased stem names one of the five datasets.

    Any extension counts here (``loans.xml`` is listed and later rejected as
    unsupported); ``notes.csv`` or ``_status.json`` are not dataset files.
    Keeps the listing's own columns next to ``dataset`` and ``extension``.
    """
    stem, ext = paths.dataset_and_extension("path")
    return landing_files.withColumn("dataset", stem).where(_is_dataset()).withColumn("extension", ext)


@session_cached
def _is_dataset() -> Column:
    return F.col("dataset").isin(*DATASETS)


def file_drop(landing_files: DataFrame) -> DataFrame:
    """Each dataset file's drop: folder, feed, ingest date and hour."""
    return dataset_files(landing_files).select("path", "dataset", *paths.drop_columns("path"))


def first_line(head_text: Column) -> Column:
    """The head text up to its first line feed, without a trailing CR."""
    line = F.regexp_extract(head_text, r"^([^\n]*)", 1)
    return F.regexp_replace(line, r"\r\z", "")


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


@session_cached
def _delimiter_exprs() -> tuple[Column, ...]:
    counts = F.array(*[_count_char(F.col("_line"), d) for d in DELIMITERS])
    position = F.array_position(F.col("_counts"), F.array_max(F.col("_counts")))
    return (
        first_line(F.col("head_text")),
        counts,
        position.cast("int"),
        F.element_at(F.array(*[F.lit(d) for d in DELIMITERS]), F.col("_pos")),
        F.element_at(F.array(*[F.lit("\\" + d if d == "|" else d) for d in DELIMITERS]), F.col("_pos")),
    )


def with_delimiter(files: DataFrame) -> DataFrame:
    """Add ``_line`` (the first line), ``delimiter`` and ``_delimiter_pattern``.

    The delimiter is the most frequent candidate in the first line, ties to
    the earlier candidate, and a comma when none occurs.
    """
    line, counts, position, delimiter, pattern = _delimiter_exprs()
    return (
        files.withColumn("_line", line)
        .withColumn("_counts", counts)
        .withColumn("_pos", position)
        .withColumns({"delimiter": delimiter, "_delimiter_pattern": pattern})
        .drop("_counts", "_pos")
    )


def file_delimiter(landing_files: DataFrame) -> DataFrame:
    """Field separator of every delimited text file with a readable head."""
    files = dataset_files(landing_files).where(
        F.col("extension").isin("csv", "txt") & F.col("head_text").isNotNull()
    )
    return with_delimiter(files).select("path", "delimiter")


def _contract_columns(dataset: Column) -> Column:
    mapping = F.create_map(
        *[x for name in DATASETS for x in (F.lit(name), F.array(*[F.lit(c) for c in CONTRACTS[name].column_names]))]
    )
    return F.element_at(mapping, dataset)


def with_header_check(files: DataFrame) -> DataFrame:
    """Add ok, missing and extra for files whose head can hold a header.

    Found names: for CSV and text, the first line split on the file's
    delimiter; for JSON, every distinct double-quoted key directly followed by
    a colon. They are compared exactly with the contract's columns.
    """
    found, missing, extra, ok = _header_exprs()
    return (
        with_delimiter(files)
        .withColumn("_found", found)
        .withColumns({"missing": missing, "extra": extra})
        .withColumn("ok", ok)
        .drop("_found", "_line", "_delimiter_pattern", "delimiter")
    )


@session_cached
def _header_exprs() -> tuple[Column, ...]:
    checkable = F.col("extension").isin(*READABLE_EXTENSIONS) & (F.length("head_text") > 0)
    json_keys = F.regexp_extract_all(F.col("head_text"), F.lit(r'"([^"]*)":'), F.lit(1))
    split_line = F.split(F.col("_line"), F.col("_delimiter_pattern"), -1)
    expected = _contract_columns(F.col("dataset"))
    found = F.when(
        checkable, F.array_distinct(F.when(F.col("extension") == "json", json_keys).otherwise(split_line))
    )
    missing = F.array_sort(F.array_except(expected, F.col("_found")))
    extra = F.array_sort(F.array_except(F.col("_found"), expected))
    ok = F.when(checkable, (F.size("missing") == 0) & (F.size("extra") == 0))
    return found, missing, extra, ok


def header_check(landing_files: DataFrame) -> DataFrame:
    """Whether each dataset file has exactly its contract's columns, by name."""
    return (
        with_header_check(dataset_files(landing_files))
        .where(F.col("ok").isNotNull())
        .select("path", "dataset", "ok", "missing", "extra")
    )


def file_row_counts(
    tables: Tables,
    with_invalid: bool = False,
    only_files: DataFrame | None = None,
    datasets: tuple[str, ...] | None = None,
) -> DataFrame:
    """(dataset, source_file, rows[, invalid_rows]) over the raw tables.

    One partial aggregation per raw table: each task emits a row per file it
    saw, so a file holding a third of all rows costs no more than any other.
    ``only_files`` (a one-column ``path`` table) restricts the scan to those
    files before aggregating; it is stored first, so that its size is known.
    The counts are stored too: joined with a listing as they are, Spark would
    test the file name of every raw row as it tests the listing's.
    """
    from dropwise.operators.checks import row_is_invalid

    if only_files is not None:
        only_files = stored(only_files.select(F.col("path").alias("source_file")), "paths")
    parts = []
    for dataset, table in RAW_TABLE_OF.items():
        if datasets is not None and dataset not in datasets:
            continue
        raw = tables[table]
        if only_files is not None:
            raw = raw.join(only_files, "source_file", "left_semi")
        aggs = [F.count(F.lit(1)).alias("rows")]
        if with_invalid:
            aggs.append(F.count_if(row_is_invalid(dataset)).alias("invalid_rows"))
        parts.append(raw.groupBy("source_file").agg(*aggs).withColumn("dataset", F.lit(dataset)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return stored(out, "file-rows")


def read_status_column(rows: Column) -> Column:
    return (
        F.when(~F.col("extension").isin(*READABLE_EXTENSIONS), F.lit("unsupported"))
        .when(F.col("head_text").isNull(), F.lit("unreadable"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(F.coalesce(rows, F.lit(0)) == 0, F.lit("no_rows"))
        .otherwise(F.lit("ok"))
    )


def file_read_status(tables: Tables) -> DataFrame:
    """Readable or not, per dataset file, and its raw row count."""
    files = dataset_files(tables.landing_files)
    counts = file_row_counts(tables)
    joined = files.join(
        counts,
        (files["path"] == counts["source_file"]) & (files["dataset"] == counts["dataset"]),
        "left",
    ).select(files["*"], counts["rows"])
    return joined.select(
        "path",
        "dataset",
        read_status_column(F.col("rows")).alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def settled_files(
    landing_files: DataFrame,
    now: dt.datetime = dt.datetime(2025, 5, 19, tzinfo=dt.timezone.utc),
    delay_seconds: float = 1.0,
) -> DataFrame:
    """Dataset files left unmodified for at least ``delay_seconds`` before ``now``."""
    cutoff = _utc(now) - dt.timedelta(seconds=delay_seconds)
    return (
        dataset_files(landing_files)
        .where(F.col("modified_at") <= F.lit(cutoff))
        .select("path", "modified_at")
    )


def drop_start(ingest_date: Column, ingest_hour: Column) -> Column:
    """The drop's hour as a UTC timestamp."""
    return F.timestamp_seconds(F.unix_date(ingest_date).cast("bigint") * 86400 + ingest_hour.cast("bigint") * 3600)


def late_files(landing_files: DataFrame, grace_hours: float = 24.0) -> DataFrame:
    """Dataset files modified more than ``grace_hours`` after their drop hour."""
    files = dataset_files(landing_files).select(
        "path", "dataset", "modified_at", paths.drop_date("path").alias("d"), paths.drop_hour("path").alias("h")
    )
    start = drop_start(F.col("d"), F.col("h"))
    delay_us = F.unix_micros("modified_at") - F.unix_micros(start)
    return (
        files.where(F.col("d").isNotNull() & F.col("h").isNotNull())
        .withColumn("drop_start", start)
        .withColumn("delay_hours", delay_us / F.lit(3_600_000_000.0))
        .where(delay_us > F.lit(int(grace_hours * 3_600_000_000)))
        .select("path", "dataset", "drop_start", "modified_at", "delay_hours")
    )


def duplicate_drop_files(landing_files: DataFrame) -> DataFrame:
    """Drops holding two or more files of one dataset."""
    files = dataset_files(landing_files).select("path", "dataset", paths.folder("path").alias("folder"))
    return (
        files.groupBy("folder", "dataset")
        .agg(F.count(F.lit(1)).alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("files") >= 2)
    )


def day_drop_rows(tables: Tables, day: dt.date = dt.date(2025, 5, 18)) -> DataFrame:
    """Readable profile and transfer files of one day's drops, per feed and hour.

    Fails when the day has no readable profiles file or no readable
    transactions file, as the daily churn report cannot run without both.
    Only the day's files are counted: the raw tables are cut to them first.
    """
    wanted = ("customer_profiles", "transactions")
    files = (
        dataset_files(tables.landing_files)
        .where(F.col("dataset").isin(*wanted) & (paths.drop_date("path") == F.lit(day)))
        .select("path", "dataset", "extension", "size_bytes", "head_text",
                paths.drop_feed("path").alias("feed"), paths.drop_hour("path").alias("ingest_hour"))
    )
    counts = file_row_counts(tables, only_files=files.select("path"), datasets=wanted)
    status = files.join(
        counts, (files["path"] == counts["source_file"]) & (files["dataset"] == counts["dataset"]), "left"
    ).select(files["*"], counts["rows"])
    readable = status.where(read_status_column(F.col("rows")) == "ok")
    result = stored(
        readable.groupBy("dataset", "feed", "ingest_hour").agg(
            F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows")
        ),
        "day-drops",
    )
    present = {r["dataset"] for r in result.select("dataset").distinct().collect()}
    missing = [d for d in wanted if d not in present]
    if missing:
        raise ValueError(f"no readable {' or '.join(missing)} file for {day.isoformat()}")
    return result
