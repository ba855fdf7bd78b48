"""The current customer table on disk, brought up to date by ingestion.

Each upsert writes a new version of the table beside the old ones, and readers
take the newest complete version. A run that stops midway therefore leaves the
table as it was; upserting the same files again changes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators.enrich import enriched
from dropwise.operators.insights import latest_profiles_of, upsert_profiles
from dropwise.sources.tables import Tables


@dataclass(frozen=True)
class CurrentProfiles:
    """A current customer table below ``root``; one writer at a time."""

    root: str

    def newest(self, spark: SparkSession) -> int | None:
        """Number of the newest complete version."""
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._version("*"), "_SUCCESS")
        found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
        return max((int(f.getPath().getParent().getName().removeprefix("version-")) for f in found), default=None)

    def _version(self, number: int | str) -> str:
        return os.path.join(self.root, f"version-{number}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._version(self.newest(spark)))

    def upsert(self, tables: Tables, files: DataFrame) -> None:
        """Merge in the profiles of accepted files.

        ``files`` are verdicts or outcomes of ingestion on files whose rows
        are in ``tables``.
        """
        spark = tables.spark
        passed = F.col("passed") if "passed" in files.columns else F.col("outcome") == "written"
        rows = enriched(tables, "customer_profiles", files.withColumn("passed", passed))
        newest = self.newest(spark)
        merged = latest_profiles_of(rows, keep_order=True) if newest is None else upsert_profiles(self.read(spark), rows)
        merged.write.mode("overwrite").parquet(self._version(0 if newest is None else newest + 1))
