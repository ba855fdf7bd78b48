"""What was known of customers at past dates, to learn from who stopped sending money."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators.churn import DEFAULT_THRESHOLD
from dropwise.operators.enrich import enriched, tenure
from dropwise.operators.gate import judged
from dropwise.operators.insights import latest_profiles
from dropwise.session import matching_paths, stored
from dropwise.sources.tables import Tables

DEFAULT_CUTOFFS = tuple(dt.date(2024 + m // 12, m % 12 + 1, 1) for m in range(5, 14))
COUNTS = ("transfers", "amount_sent", "tickets", "late_bills", "loans")
STATES_SCHEMA = (
    "cutoff date, customer_id string, days_inactive int, transfers bigint, amount_sent bigint, tickets bigint, "
    "late_bills bigint, loans bigint, tenure int, city string, customer_tier string, churned int"
)
TRAITS = ("days_inactive", "transfers", "tickets", "late_bills", "loans", "tenure")
# Weight of the squared weights in the model's loss, halved by Spark.
PENALTY = 0.01


def customer_states(
    tables: Tables, cutoffs: Sequence[dt.date] = DEFAULT_CUTOFFS, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """One row per cutoff and customer who sent money in the ``threshold`` days before it.

    Only ``churned`` looks at or beyond the cutoff: it is 1 if the customer
    sends nothing from then on for ``threshold`` days. Every row of the facts is
    copied to the cutoffs that it matters to and summed there at once, so all
    facts share one shuffle of pre-aggregated rows.
    """
    gate = judged(tables)
    ends = F.array(*[F.lit(c) for c in cutoffs])
    cutoff = F.col("cutoff")

    def at_cutoffs(dataset: str, who: str, day: str, matters: Callable[[Column], Column]) -> DataFrame:
        rows = enriched(tables, dataset, gate).withColumn("cutoff", F.explode(F.filter(ends, matters)))
        return rows.withColumnsRenamed({who: "customer_id", day: "day"})

    def counted(dataset: str, day: str, name: str, condition: Column | None = None) -> DataFrame:
        rows = at_cutoffs(dataset, "customer_id", day, lambda c: F.col(day) < c)
        rows = rows if condition is None else rows.where(condition)
        return rows.select("cutoff", "customer_id", F.lit(1).cast("bigint").alias(name))

    def around(c: Column) -> Column:
        return F.col("transaction_date").between(F.date_sub(c, threshold), F.date_add(c, threshold))

    before = F.col("day") < cutoff
    sent = at_cutoffs("transactions", "sender", "transaction_date", around).select(
        "cutoff", "customer_id",
        F.when(before, F.col("day")).alias("last"),
        F.when(before, F.lit(1).cast("bigint")).alias("transfers"),
        F.when(before, F.col("transaction_amount")).alias("amount_sent"),
        (~before).alias("stays"),
    )
    facts = [
        sent,
        counted("support_tickets", "complaint_date", "tickets"),
        counted("credit_cards_billing", "payment_date", "late_bills", F.col("late_days") > 0),
        counted("loans", "utilization_date", "loans"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    states = together.groupBy("cutoff", "customer_id").agg(
        F.max("last").alias("last"), F.bool_or("stays").alias("stays"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
    ).where(F.col("last").isNotNull())
    profiles = latest_profiles(tables, gate).select("customer_id", "city", "customer_tier", "account_open_date")
    return states.join(profiles, "customer_id", "left").select(
        "cutoff", "customer_id", F.datediff(cutoff, "last").alias("days_inactive"), *COUNTS,
        tenure(cutoff, F.col("account_open_date")).alias("tenure"), "city", "customer_tier",
        F.when(F.col("stays"), 0).otherwise(1).alias("churned"),
    )


@dataclass(frozen=True)
class TrainingTable:
    """Customer states on disk below ``root``, to which cutoffs are added."""

    root: str

    def _parts(self, spark: SparkSession) -> list[str]:
        """Parts written completely; one that a stopped run left is never read."""
        return [os.path.dirname(p) for p in matching_paths(spark, os.path.join(self.root, "part=*", "_SUCCESS"))]

    def read(self, spark: SparkSession) -> DataFrame:
        parts = self._parts(spark)
        nothing = spark.createDataFrame([], STATES_SCHEMA)
        if not parts:
            return nothing
        return spark.read.schema(STATES_SCHEMA).option("basePath", self.root).parquet(*parts).select(*nothing.columns)

    def add(self, tables: Tables, cutoffs: Sequence[dt.date] = DEFAULT_CUTOFFS, threshold: int = DEFAULT_THRESHOLD) -> None:
        """Write the rows of cutoffs that the table lacks; those of others stay as they are."""
        spark = tables.spark
        known = {r["cutoff"] for r in self.read(spark).select("cutoff").distinct().collect()}
        new = [c for c in cutoffs if c not in known]
        if new:
            part = os.path.join(self.root, f"part={uuid.uuid4().hex}")
            customer_states(tables, new, threshold).write.partitionBy("cutoff").parquet(part)


def churn_drivers(states: DataFrame) -> DataFrame:
    """The factor by which one standard deviation more of a trait changes the odds of churning.

    A logistic model weighs all traits together, with a small penalty on large
    weights. Customers without a tenure are left out. Without both outcomes
    there is nothing to explain, and the result is empty.
    """
    spark = states.sparkSession
    rows = stored(states.where(F.col("tenure").isNotNull()).select(*TRAITS, "churned"), "churn-traits")
    spread = [f(t).alias(f"{name}_{t}") for t in TRAITS for name, f in (("mean", F.avg), ("sd", F.stddev_samp))]
    seen = rows.agg(F.min("churned").alias("low"), F.max("churned").alias("high"), *spread).first()
    schema = "trait string, odds_ratio double"
    if seen["low"] == seen["high"]:
        return spark.createDataFrame([], schema)
    scaled = [(F.col(t) - seen[f"mean_{t}"]) / seen[f"sd_{t}"] if seen[f"sd_{t}"] else F.lit(0.0) for t in TRAITS]
    samples = rows.select(F.col("churned").cast("double").alias("label"), array_to_vector(F.array(*scaled)).alias("features"))
    model = LogisticRegression(regParam=PENALTY, standardization=False, tol=1e-9, maxIter=200).fit(samples)
    weights = [(t, float(w)) for t, w in zip(TRAITS, model.coefficients)]
    return spark.createDataFrame(weights, "trait string, w double").select("trait", F.exp("w").alias("odds_ratio"))
