"""Read landed files from their bytes into the landed-data tables.

A table of whole files (path, time, content) comes from a landing folder, or
from whatever else delivers files as bytes. ``listing_of`` gives each file's
``landing_files`` row, and ``read_records`` its records: every value as text,
with the file's path and the record's number. A file is read by one task,
because quoted line feeds and JSON arrays can't be cut safely; files are
spread over the tasks. Each file also gives one row about itself: whether its
header is right, or why it can't be read. A bad file never stops the others.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.contract import CONTRACTS, READABLE_EXTENSIONS
from dropwise.sources.landing import dataset_files, with_delimiter
from dropwise.sources.tables import DROP_KEYS, RAW_TABLE_OF, TABLE_NAMES, Tables, with_drop_keys

HEAD_BYTES = 2048
# Records handed to Spark at a time.
BATCH_RECORDS = 20_000
RECORD_SCHEMA = "source_file string, line_no bigint, dataset string, fields array<string>, problem string, header_ok boolean"
RECORD_NAMES = ["source_file", "line_no", "dataset", "fields", "problem", "header_ok"]
RECORD_TYPES = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.string(), pa.bool_()]


def landed_contents(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, at any depth: path, sent_at and content.

    Files are listed and read by Spark, so any store that Spark reads will do.
    Files whose name begins with ``_`` or ``.`` are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    files = files.select("path", F.col("modificationTime").alias("sent_at"), "content")
    return files.unionByName(_empty_files(spark, root))


def _empty_files(spark: SparkSession, root: str) -> DataFrame:
    """The empty files under ``root``: Spark's scans skip them, but they must be reported."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    rows = []
    while found.hasNext():
        file = found.next()
        if file.getLen() == 0 and file.getPath().getName()[0] not in "_.":
            rows.append((file.getPath().toString(), file.getModificationTime()))
    empty = spark.createDataFrame(rows, "path string, modified long")
    return empty.select("path", F.timestamp_millis("modified").alias("sent_at"), F.lit(b"").alias("content"))


def head_text(content: Column) -> Column:
    """The first HEAD_BYTES bytes as text; null if they aren't UTF-8.

    A character that the cut splits is left out.
    """
    heads = [F.substring(content, 1, HEAD_BYTES - cut).cast("string") for cut in range(4)]
    whole = F.when(F.is_valid_utf8(heads[0]), heads[0])
    shorter = [F.when((F.octet_length(content) > HEAD_BYTES) & F.is_valid_utf8(h), h) for h in heads[1:]]
    return F.coalesce(whole, *shorter)


def listing_of(contents: DataFrame) -> DataFrame:
    """The ``landing_files`` rows of whole files."""
    size = F.octet_length("content").cast("bigint").alias("size_bytes")
    return contents.select("path", size, F.col("sent_at").alias("modified_at"), head_text(F.col("content")).alias("head_text"))


class Unreadable(ValueError):
    """Why a file gives no records."""


def delimited_records(text: str, delimiter: str) -> Iterator[list[str]]:
    """Records of delimited text, without empty lines.

    Fields in double quotes may hold delimiters, line ends and doubled quotes.
    """
    sep = re.escape(delimiter)
    field = re.compile(rf'(?:"((?:[^"]|"")*)"|([^{sep}\n]*?))({sep}|\r?\n|\r?\Z)')
    record: list[str] = []
    at = 0
    while at < len(text):
        m = field.match(text, at)
        quoted, plain, end = m.groups()
        record.append(plain if quoted is None else quoted.replace('""', '"'))
        at = m.end()
        if end == delimiter:
            if at == len(text):
                record.append("")
            else:
                continue
        if record != [""] or quoted is not None:
            yield record
        record = []


def _first_values(pairs: list[tuple[str, object]]) -> dict[str, object]:
    """A JSON object; of repeated keys the first counts."""
    return dict(reversed(pairs))


def file_records(content: bytes, extension: str, delimiter: str | None, columns: list[str]) -> tuple[list[str], list[list[str | None]]]:
    """A file's header names (or the keys of all its objects) and its records.

    The records have their values in the order of ``columns``. Raises Unreadable.
    """
    try:
        text = content.decode("utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError as e:
        raise Unreadable("not UTF-8") from e
    if extension == "json":
        try:
            rows = json.loads(text, parse_int=str, parse_float=str, parse_constant=str, object_pairs_hook=_first_values)
        except (ValueError, RecursionError) as e:
            raise Unreadable("not complete JSON") from e
        if not isinstance(rows, list) or not all(isinstance(r, dict) for r in rows):
            raise Unreadable("not an array of objects")
        as_text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v, ensure_ascii=False)
        return list(dict.fromkeys(k for r in rows for k in r)), [[as_text(r.get(c)) for c in columns] for r in rows]
    records = list(delimited_records(text, delimiter or ","))
    if not records:
        return [], []
    header, rows = records[0], records[1:]
    if any(len(r) > len(header) for r in rows):
        raise Unreadable("a record has more fields than the header")
    places = [header.index(c) if c in header else len(header) for c in columns]
    return header, [[(r[i] or None) if i < len(r) else None for i in places] for r in rows]


def read_records(contents: DataFrame) -> DataFrame:
    """The records of every dataset file: source_file, line_no, dataset, fields, problem, header_ok.

    ``fields`` has the values in the order of the dataset's contract, found by
    header name or key. One more row for each file, without ``line_no``, says in
    ``header_ok`` whether its names are exactly the contract's columns, or in
    ``problem`` why it can't be read.
    """
    files = contents.select("path", "content", head_text(F.col("content")).alias("head_text"))
    files = with_delimiter(dataset_files(files)).where(F.col("extension").isin(*READABLE_EXTENSIONS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(path: str, dataset: str, lines: range | list, fields: list, problem: str | None = None, header_ok: bool | None = None) -> pa.RecordBatch:
            n = len(lines)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                ([path] * n, lines, [dataset] * n, fields, [problem] * n, [header_ok] * n), RECORD_TYPES
            )], RECORD_NAMES)

        for batch in batches:
            # One file at a time, as a batch may hold many.
            for path, dataset, extension, delimiter, content in zip(*batch.columns):
                path, dataset = path.as_py(), dataset.as_py()
                columns = CONTRACTS[dataset].column_names
                try:
                    header, rows = file_records(content.as_py(), extension.as_py(), delimiter.as_py(), columns)
                except Unreadable as e:
                    yield table(path, dataset, [None], [None], problem=str(e))
                    continue
                yield table(path, dataset, [None], [None], header_ok=sorted(header) == sorted(columns))
                for i in range(0, len(rows), BATCH_RECORDS):
                    part = rows[i : i + BATCH_RECORDS]
                    yield table(path, dataset, range(i + 1, i + len(part) + 1), part)

    # Thousands of files may lie in one part of a table, which is one task's.
    files = files.select("path", "dataset", "extension", "delimiter", "content").repartition("path")
    return files.mapInArrow(read, RECORD_SCHEMA)


def raw_table(records: DataFrame, dataset: str) -> DataFrame:
    """One dataset's raw table from the records of read_records()."""
    columns = CONTRACTS[dataset].column_names
    rows = records.where((F.col("dataset") == dataset) & F.col("line_no").isNotNull())
    return rows.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(columns)], "source_file", "line_no")


def write_landed_tables(contents: DataFrame, folder: str) -> DataFrame:
    """Write files as the landed-data tables that ``Tables.from_parquet(folder)`` opens.

    Adds to tables that are there. The files are read once: their records are
    stored first (``_records``), and the raw tables are written from them,
    partitioned by drop. Returns what read_records() gives for all of them.
    """
    spark, load = contents.sparkSession, uuid.uuid4().hex
    stored = f"{folder}/_records.parquet"
    read_records(contents).withColumn("load", F.lit(load)).write.mode("append").partitionBy("load", "dataset").parquet(stored)
    records = spark.read.schema(f"{RECORD_SCHEMA}, load string").parquet(stored)
    for dataset, table in RAW_TABLE_OF.items():
        write_by_drop(raw_table(records.where(F.col("load") == load), dataset), f"{folder}/{table}.parquet")
    listing_of(contents).write.mode("append").parquet(f"{folder}/landing_files.parquet")
    return records.drop("load")


def write_by_drop(rows: DataFrame, path: str) -> None:
    """Append raw rows to a table partitioned by drop.

    Rebalancing gives each drop files of a good size: one task takes several
    small drops, and a very large one is split between tasks.
    """
    with_drop_keys(rows).hint("rebalance", *DROP_KEYS).write.mode("append").partitionBy(*DROP_KEYS).parquet(path)


def lay_out_by_drop(tables: Tables, folder: str) -> Tables:
    """Write landed-data tables to a new folder with the raw ones partitioned by drop."""
    for name in TABLE_NAMES:
        path = f"{folder}/{name}.parquet"
        if name in RAW_TABLE_OF.values():
            write_by_drop(tables[name], path)
        else:
            tables[name].write.parquet(path)
    return Tables.from_parquet(tables.spark, folder)


def union_drops(frames: list[DataFrame]) -> DataFrame:
    """All rows of several drops' tables, by column name, repeats kept.

    A customer listed in two drops appears twice; a column one drop lacks is
    null in its rows.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
