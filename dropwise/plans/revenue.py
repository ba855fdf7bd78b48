"""Monthly revenue on disk, restated when producers resend files or send new ones.

What each file adds to each month is stored beside the monthly figures. A new
version of a file then changes them by the difference to its last version, and
no other file's rows are read again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators.insights import revenue_rows
from dropwise.session import matching_paths, stored
from dropwise.sources.tables import Tables

# Decimal sums are exact, so the figures don't depend on the order of files,
# and taking a file's amounts off leaves no rest.
AMOUNT = "decimal(28,6)"
MONTHS_SCHEMA = "month date, source string, revenue decimal(38,6), rows bigint"
_MONTHS = "array<struct<month: date, source: string, revenue: decimal(38,6), rows: bigint>>"
FILES_SCHEMA = f"path string, modified_at timestamp, version int, months {_MONTHS}, replaced {_MONTHS}"
# After so many versions the newest row of every file is written as one table.
FOLDED_VERSIONS = 100


def file_revenue(tables: Tables, gate: DataFrame) -> DataFrame:
    """What each accepted file adds to each month: one row per file."""
    per_month = revenue_rows(tables, gate).groupBy("source_file", "month", "source").agg(
        F.sum(F.col("v").cast(AMOUNT)).alias("revenue"), F.count(F.lit(1)).alias("rows")
    )
    month = F.struct("month", "source", "revenue", "rows")
    per_file = per_month.groupBy(F.col("source_file").alias("path")).agg(F.collect_list(month).alias("months"))
    return per_file.join(tables.landing_files.select("path", "modified_at"), "path")


@dataclass(frozen=True)
class StoredRevenue:
    """Revenue per month and source below ``root``; one writer at a time.

    Each update writes a new version, complete once its monthly figures are;
    an update that stopped before that is written anew. Of several versions of
    a file the one modified last counts, in whatever order they come, and a
    file that comes again changes nothing.
    """

    root: str

    def _path(self, version: int | str, table: str) -> str:
        return os.path.join(self.root, f"version-{version}", table)

    def newest(self, spark: SparkSession) -> int | None:
        """Number of the newest complete version."""
        done = matching_paths(spark, self._path("*", "months/_SUCCESS"))
        return max((int(p.split("/")[-3].removeprefix("version-")) for p in done), default=None)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The monthly figures, the newest unless a version is given."""
        version = self.newest(spark) if version is None else version
        return spark.read.schema(MONTHS_SCHEMA).parquet(self._path(version, "months"))

    def _files(self, spark: SparkSession, version: int) -> DataFrame:
        """What every file added up to a version; replaced rows may be among them."""
        fold = version - version % FOLDED_VERSIONS
        parts = [self._path(v, "files") for v in range(fold + 1 if fold else 0, version + 1)]
        parts += [self._path(fold, "all_files")] if fold else []
        return spark.read.schema(FILES_SCHEMA).parquet(*parts)

    def upsert(self, tables: Tables, files: DataFrame) -> None:
        """Count accepted files in, in place of their earlier versions.

        ``files`` are verdicts or outcomes of ingestion on files that
        ``tables`` list. Rejected files change nothing.
        """
        spark = tables.spark
        passed = F.col("passed") if "passed" in files.columns else F.col("outcome") == "written"
        new = stored(file_revenue(tables, files.withColumn("passed", passed)), "file-revenue")
        newest = self.newest(spark)
        version = 0 if newest is None else newest + 1
        if newest is None:
            known = spark.createDataFrame([], FILES_SCHEMA)
            figures = spark.createDataFrame([], MONTHS_SCHEMA)
        else:
            known = self._files(spark, newest).join(new.select("path"), "path", "left_semi")
            figures = self.read(spark, newest)
        last = _newest_of_each(known).select("path", F.col("modified_at").alias("last_at"), F.col("months").alias("replaced"))
        counted = new.join(last, "path", "left").where(F.col("last_at").isNull() | (F.col("modified_at") >= F.col("last_at")))
        counted = counted.select("path", "modified_at", F.lit(version).alias("version"), "months", "replaced")
        counted.write.mode("overwrite").parquet(self._path(version, "files"))
        if version and version % FOLDED_VERSIONS == 0:
            written = spark.read.schema(FILES_SCHEMA).parquet(self._path(version, "files"))
            every = _newest_of_each(self._files(spark, newest).unionByName(written))
            every.write.mode("overwrite").parquet(self._path(version, "all_files"))

        counted = spark.read.schema(FILES_SCHEMA).parquet(self._path(version, "files"))
        gone = counted.select(F.inline("replaced")).withColumns({"revenue": -F.col("revenue"), "rows": -F.col("rows")})
        changed = figures.unionByName(counted.select(F.inline("months"))).unionByName(gone)
        changed = changed.groupBy("month", "source").agg(F.sum("revenue").alias("revenue"), F.sum("rows").alias("rows"))
        changed.where("rows > 0").write.mode("overwrite").parquet(self._path(version, "months"))

    def restated(self, spark: SparkSession, since: int) -> DataFrame:
        """The figures of an earlier version beside the newest ones; 0 where a version has none."""
        sides = []
        for version, side, other in ((since, "before", "after"), (None, "after", "before")):
            figures = self.read(spark, version).select(
                "month", "source", F.col("revenue").alias(f"revenue_{side}"), F.col("rows").alias(f"rows_{side}")
            )
            sides.append(figures.withColumns({f"revenue_{other}": F.lit(None), f"rows_{other}": F.lit(None)}))
        both = sides[0].unionByName(sides[1]).groupBy("month", "source")
        return both.agg(*[
            F.coalesce(F.sum(f"{name}_{side}"), F.lit(0)).cast(kind).alias(f"{name}_{side}")
            for side in ("before", "after") for name, kind in (("revenue", "double"), ("rows", "bigint"))
        ])


def _newest_of_each(files: DataFrame) -> DataFrame:
    """The row of each file's last version."""
    row = F.struct("modified_at", "version", "months", "replaced")
    newest = files.groupBy("path").agg(F.max_by(row, F.struct("modified_at", "version")).alias("row"))
    return newest.select("path", "row.*")
