"""Access to the landed-data tables.

The ingestion jobs work on the landing area as tables:

* ``landing_files``: one row per landed file (path, size_bytes, modified_at,
  head_text: the first 2,048 bytes decoded as UTF-8);
* ``profiles_raw``, ``tickets_raw``, ``bills_raw``, ``transfers_raw`` and
  ``loans_raw``: every row of every file of a dataset, all values as text,
  with ``source_file`` and the 1-based ``line_no`` that identify the row;
* ``folder_status``: the append-only ledger of earlier runs;
* ``word_list``: the dictionary used to recover masked text.

``dropwise.sources.files`` builds the same tables straight from a landing
folder, the raw ones partitioned by drop (feed and date), so that a run reads
only the drops it works on; ``Tables`` reads them from Parquet. Reading is lazy, so Catalyst
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.functions import paths
from dropwise.session import matching_paths

TABLE_NAMES = (
    "landing_files",
    "profiles_raw",
    "tickets_raw",
    "bills_raw",
    "transfers_raw",
    "loans_raw",
    "folder_status",
    "word_list",
)

# Column layout of each table. Reading with a known schema skips schema
# inference, so opening a table touches no file footers on the driver.
SCHEMAS = {
    "landing_files": "path string, size_bytes bigint, modified_at timestamp, head_text string",
    "profiles_raw": "customer_id string, name string, gender string, age string, city string, "
    "account_open_date string, product_type string, customer_tier string, source_file string, line_no bigint",
    "tickets_raw": "ticket_id string, customer_id string, complaint_category string, complaint_date string, "
    "severity string, source_file string, line_no bigint",
    "bills_raw": "bill_id string, customer_id string, month string, amount_due string, amount_paid string, "
    "payment_date string, source_file string, line_no bigint",
    "transfers_raw": "sender string, receiver string, transaction_amount string, transaction_date string, "
    "source_file string, line_no bigint",
    "loans_raw": "customer_id string, loan_type string, amount_utilized string, utilization_date string, "
    "loan_reason string, source_file string, line_no bigint",
    "folder_status": "folder string, dataset string, valid boolean, saved boolean, recorded_at timestamp",
    "word_list": "word string",
}

RAW_TABLE_OF = {
    "customer_profiles": "profiles_raw",
    "support_tickets": "tickets_raw",
    "credit_cards_billing": "bills_raw",
    "transactions": "transfers_raw",
    "loans": "loans_raw",
}


# Partition columns of a raw table laid out by drop: names of the feed's and
# the date's folder.
DROP_KEYS = ["drop_feed", "drop_date"]
# Drops named one by one in a scan; more are joined with it instead.
NAMED_DROPS = 200
# Ranges of paths that a scan compares each row with. A filter of hundreds takes
# longer than the rules on the row.
PATH_RANGES = 4


def with_drop_keys(rows: DataFrame) -> DataFrame:
    """Raw rows with the columns that raw tables are partitioned by."""
    return rows.withColumns(dict(zip(DROP_KEYS, paths.drop_folders("source_file"))))


@dataclass
class Tables:
    """The landed-data tables of one landing area, as lazy DataFrames.

    Tables stored as files are opened on first use, so a job that needs two
    of them never lists the others. ``verdicts`` optionally holds the per-file
    verdicts of earlier runs, which analytics then use instead of judging again.
    """

    spark: SparkSession
    frames: dict[str, DataFrame]
    folder: str | None = None
    from_folder: set[str] = field(default_factory=set)
    verdicts: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Tables":
        """Tables stored as ``<folder>/<name>.parquet``."""
        return cls(spark, {}, folder)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, dict(frames))

    def _opened(self, name: str) -> DataFrame:
        """A table with its partition columns."""
        if name not in self.frames and self.folder is not None:
            path = os.path.join(self.folder, f"{name}.parquet")
            schema = SCHEMAS[name]
            if name in RAW_TABLE_OF.values() and matching_paths(self.spark, f"{path}/{DROP_KEYS[0]}=*"):
                schema += "".join(f", {k} string" for k in DROP_KEYS)
            self.frames[name] = self.spark.read.schema(schema).parquet(path)
            self.from_folder.add(name)
        return self.frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        table = self._opened(name)
        return table.drop(*DROP_KEYS) if DROP_KEYS[0] in table.columns else table

    def reopened(self) -> "Tables":
        """These tables with those stored as files opened anew, so that later rows are seen."""
        return Tables(self.spark, {k: v for k, v in self.frames.items() if k not in self.from_folder}, self.folder)

    def raw(self, dataset: str) -> DataFrame:
        """Raw rows of one dataset, by dataset name."""
        return self[RAW_TABLE_OF[dataset]]

    def replace(self, **frames: DataFrame) -> "Tables":
        """The same tables with some replaced (say, a listing cut to one drop)."""
        merged = dict(self.frames)
        merged.update(frames)
        return Tables(self.spark, merged, self.folder, set(self.from_folder) - set(frames), self.verdicts)

    def for_files(self, files: DataFrame) -> "Tables":
        """These tables with the raw rows cut to the drops of some files.

        ``files`` has a ``path`` column. Tables laid out by drop are read in
        those partitions only. Within a table, the range of each drop's paths
        reaches the Parquet scan, which skips row groups outside all of them.
        Rows of other files in these drops may stay, so callers still join
        with their file set.
        """
        keys = [k.alias(n) for k, n in zip(paths.drop_folders("path"), DROP_KEYS)]
        drops = files.groupBy(*keys).agg(F.min("path").alias("low"), F.max("path").alias("high"))
        named = drops.limit(NAMED_DROPS + 1).collect()
        return self.replace(**{t: _in_drops(self._opened(t), drops, named) for t in RAW_TABLE_OF.values()})

    @property
    def landing_files(self) -> DataFrame:
        return self["landing_files"]

    @property
    def folder_status(self) -> DataFrame:
        return self["folder_status"]

    @property
    def word_list(self) -> DataFrame:
        return self["word_list"]


def _in_drops(rows: DataFrame, drops: DataFrame, named: list) -> DataFrame:
    """Raw rows of some drops: ``named`` has them all, unless they are too many."""
    partitioned = DROP_KEYS[0] in rows.columns
    if len(named) > NAMED_DROPS:
        if not partitioned:
            low, high = drops.agg(F.min("low"), F.max("high")).first()
            return rows.where(F.col("source_file").between(low, high))
        # A filter on the drops lets Spark prune partitions by them while it runs.
        known = drops.where(F.col("low") >= "").select(*[F.coalesce(k, F.lit("")).alias(k) for k in DROP_KEYS])
        same = [F.coalesce(rows[k], F.lit("")) == known[k] for k in DROP_KEYS]
        return rows.join(known, same, "left_semi")

    inside = reduce(or_, [F.col("source_file").between(*ends) for ends in path_ranges(named)], F.lit(False))
    if not partitioned:
        return rows.where(inside)
    # A condition on partition columns alone selects folders and isn't repeated on rows.
    drop = lambda d: reduce(Column.__and__, [F.col(k).eqNullSafe(d[k]) for k in DROP_KEYS])
    return rows.where(reduce(or_, map(drop, named), F.lit(False))).where(inside)


def path_ranges(drops: list) -> list[tuple[str, str]]:
    """The ranges of some drops' paths, neighbours joined so that at most PATH_RANGES are left."""
    ends = sorted((d["low"], d["high"]) for d in drops if d["low"] is not None)
    size = -(-len(ends) // PATH_RANGES) or 1
    return [(ends[i][0], max(high for _, high in ends[i : i + size])) for i in range(0, len(ends), size)]
