"""Customers over time: lapses, retention by cohort, and versions of their profile.

Transfers are first reduced to one row per sender and day (or month), and
profiles to one row per customer and drop. What a window then sorts for one
customer is bounded by the calendar, however many rows the customer has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.operators.churn import DEFAULT_AS_OF, DEFAULT_THRESHOLD
from dropwise.operators.gate import accepted_rows, judged
from dropwise.operators.insights import latest_profiles
from dropwise.operators.typed import typed
from dropwise.sources.landing import drop_start
from dropwise.sources.tables import Tables

VERSIONED_COLUMNS = ["city", "product_type", "customer_tier"]


def churn_spells(tables: Tables, as_of: dt.date = DEFAULT_AS_OF, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Every lapse of more than ``threshold`` days in a customer's sending.

    A lapse ends with the customer's next transfer; the last one is open and
    is measured up to ``as_of``.
    """
    transfers = typed(accepted_rows(tables, "transactions"), "transactions", with_drop=False)
    days = transfers.select(F.col("sender").alias("customer_id"), F.col("transaction_date").alias("last_transfer_date")).distinct()
    following = F.lead("last_transfer_date").over(Window.partitionBy("customer_id").orderBy("last_transfer_date"))
    gaps = days.withColumn("returned_on", following).withColumn(
        "days_inactive", F.datediff(F.coalesce("returned_on", F.lit(as_of)), "last_transfer_date")
    )
    return gaps.where(F.col("days_inactive") > threshold).select(
        "customer_id",
        "last_transfer_date",
        F.date_add("last_transfer_date", threshold + 1).alias("churned_on"),
        "returned_on",
        "days_inactive",
    )


def cohort_retention(tables: Tables) -> DataFrame:
    """Share of each account-opening month's customers who send money in later months."""
    gate = judged(tables, "customer_profiles", "transactions")
    customers = latest_profiles(tables, gate).select("customer_id", F.trunc("account_open_date", "month").alias("cohort"))
    transfers = typed(accepted_rows(tables, "transactions", gate), "transactions", with_drop=False)
    months = transfers.groupBy(F.col("sender").alias("customer_id")).agg(
        F.collect_set(F.trunc("transaction_date", "month")).alias("months")
    )
    # Each customer counts once under the null month, which gives the cohort's size.
    everyone = F.array(F.lit(None).cast("date"))
    counted = (
        customers.join(months, "customer_id", "left")
        .select("cohort", F.explode(F.concat(everyone, F.coalesce("months", F.array().cast("array<date>")))).alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    size = F.max(F.when(F.col("month").isNull(), F.col("active"))).over(Window.partitionBy("cohort"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return (
        counted.withColumn("customers", size)
        .where(F.col("month") >= F.col("cohort"))
        .select("cohort", "month", since.alias("months_since"), "customers", "active",
                (F.col("active") / F.col("customers")).alias("retention"))
    )


def profile_history(tables: Tables) -> DataFrame:
    """Each version of a customer's city, product and tier, with its time span.

    Drops are taken in the order of their hours, all feeds together; rows of
    files outside a dated folder have no place in that order and are left out.
    """
    rows = typed(accepted_rows(tables, "customer_profiles"), "customer_profiles")
    rows = rows.withColumn("at", drop_start(F.col("ingest_date"), F.col("ingest_hour"))).where(F.col("at").isNotNull())
    per_drop = (
        rows.groupBy("customer_id", "at")
        .agg(F.max_by(F.struct(*VERSIONED_COLUMNS), F.struct("source_file", "line_no")).alias("version"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("at")
    # Structs compare field by field with nulls equal; before the first drop there is no version at all.
    begins = ~F.col("version").eqNullSafe(F.lag("version").over(in_order))
    runs = (
        per_drop.withColumn("begins", begins.cast("int"))
        .withColumn("run", F.sum("begins").over(in_order))
        .groupBy("customer_id", "run")
        .agg(F.min("at").alias("valid_from"), F.any_value("version").alias("version"), F.count(F.lit(1)).alias("drops"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return runs.withColumn("valid_to", following).select(
        "customer_id", "valid_from", "valid_to", *[F.col(f"version.{c}").alias(c) for c in VERSIONED_COLUMNS], "drops"
    )
