"""Enrichment of accepted rows, and per-drop statistics.

Ages and tenures are measured from the drop's date (``ingest_date``), never
from the clock, so a file that lands late in an old folder is enriched as of
its own drop. Every derived value is a built-in expression; nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.functions.parse import parse_month
from dropwise.operators.gate import accepted_rows
from dropwise.operators.typed import typed
from dropwise.sources.tables import Tables

# Fee and charge constants of the bank's enrichment rules.
LATE_FINE_PER_DAY = 5.15  # fine per day a card bill is paid late
TRANSFER_FEE_FIXED = 0.50  # fixed part of a transfer's fee
TRANSFER_FEE_RATE = 0.001  # proportional part of a transfer's fee
LOAN_CHARGE_RATE = 0.20  # share of the utilized amount charged on a loan
LOAN_CHARGE_FIXED = 1000.0  # fixed charge on a loan
DAYS_PER_YEAR = 365.25
LOYAL_AFTER_YEARS = 5
NEWCOMER_BELOW_YEARS = 1

DROP = ["feed", "ingest_date", "ingest_hour"]


def tenure(as_of: Column, opened: Column) -> Column:
    """Whole 365.25-day years since an account was opened."""
    return F.floor(F.datediff(as_of, opened) / F.lit(DAYS_PER_YEAR)).cast("int")


def enrich_profiles_df(typed_rows: DataFrame) -> DataFrame:
    """Tenure in whole 365.25-day years and the loyalty segment."""
    return typed_rows.withColumn("tenure", tenure(F.col("ingest_date"), F.col("account_open_date"))).withColumn(
        "customer_segment",
        F.when(F.col("tenure") > LOYAL_AFTER_YEARS, F.lit("Loyal"))
        .when(F.col("tenure") < NEWCOMER_BELOW_YEARS, F.lit("Newcomer"))
        .otherwise(F.lit("Normal")),
    )


def enrich_tickets_df(typed_rows: DataFrame) -> DataFrame:
    """Age of a ticket in days since the complaint."""
    return typed_rows.withColumn("age", F.datediff(F.col("ingest_date"), F.col("complaint_date")))


def enrich_bills_df(typed_rows: DataFrame) -> DataFrame:
    """Payment status, debt, due date, days late, fine and total owed."""
    due = parse_month("month")
    return (
        typed_rows.withColumn("fully_paid", F.col("amount_due") <= F.col("amount_paid"))
        .withColumn(
            "debt",
            F.when(F.col("fully_paid"), F.lit(0.0)).otherwise(F.col("amount_due") - F.col("amount_paid")),
        )
        .withColumn("due_date", due)
        .withColumn("late_days", F.datediff(F.col("payment_date"), F.col("due_date")))
        .withColumn(
            "fine",
            F.when(F.col("late_days") < 0, F.lit(0.0)).otherwise(F.col("late_days") * F.lit(LATE_FINE_PER_DAY)),
        )
        .withColumn("total_amount", F.col("amount_due") + F.col("fine"))
    )


def enrich_transfers_df(typed_rows: DataFrame) -> DataFrame:
    """The bank's fee on a transfer and the total charged to the sender."""
    cost = F.lit(TRANSFER_FEE_FIXED) + F.lit(TRANSFER_FEE_RATE) * F.col("transaction_amount")
    return typed_rows.withColumn("cost", cost).withColumn(
        "total_amount", F.col("transaction_amount") + F.col("cost")
    )


def enrich_loans_df(typed_rows: DataFrame) -> DataFrame:
    """Age of a loan in days and the bank's charge on it."""
    return typed_rows.withColumn("age", F.datediff(F.col("ingest_date"), F.col("utilization_date"))).withColumn(
        "total_cost", F.col("amount_utilized") * F.lit(LOAN_CHARGE_RATE) + F.lit(LOAN_CHARGE_FIXED)
    )


ENRICHERS = {
    "customer_profiles": enrich_profiles_df,
    "support_tickets": enrich_tickets_df,
    "credit_cards_billing": enrich_bills_df,
    "transactions": enrich_transfers_df,
    "loans": enrich_loans_df,
}

# Output columns of each enrichment, after source_file and line_no.
ENRICHED_COLUMNS = {
    "customer_profiles": ["customer_id", "tenure", "customer_segment"],
    "support_tickets": ["ticket_id", "customer_id", "age"],
    "credit_cards_billing": [
        "bill_id", "customer_id", "fully_paid", "debt", "due_date", "payment_date", "late_days", "fine", "total_amount",
    ],
    "transactions": ["sender", "receiver", "cost", "total_amount"],
    "loans": ["customer_id", "age", "total_cost"],
}


def enrich_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Apply the dataset's enrichment to its typed rows (KeyError if unknown)."""
    return df.transform(ENRICHERS[dataset])


def enriched(tables: Tables, dataset: str, gate: DataFrame | None = None) -> DataFrame:
    """Accepted rows of a dataset, typed and enriched, all columns kept."""
    return enrich_dataset(typed(accepted_rows(tables, dataset, gate), dataset), dataset)


def enriched_view(tables: Tables, dataset: str) -> DataFrame:
    """The published columns of an enrichment."""
    return enriched(tables, dataset).select("source_file", "line_no", *ENRICHED_COLUMNS[dataset])


def profile_stats(tables: Tables) -> DataFrame:
    """Per drop: rows, tenure range and rows per loyalty segment."""
    seg = F.col("customer_segment")
    return (
        enriched(tables, "customer_profiles")
        .groupBy(*DROP)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("tenure").alias("min_tenure"),
            F.max("tenure").alias("max_tenure"),
            F.count_if(seg == "Loyal").alias("loyal"),
            F.count_if(seg == "Normal").alias("normal"),
            F.count_if(seg == "Newcomer").alias("newcomer"),
        )
    )


def ticket_stats(tables: Tables) -> DataFrame:
    """Per drop: rows and the range of ticket ages."""
    return (
        enriched(tables, "support_tickets")
        .groupBy(*DROP)
        .agg(F.count(F.lit(1)).alias("rows"), F.min("age").alias("min_age"), F.max("age").alias("max_age"))
    )


def billing_stats(tables: Tables) -> DataFrame:
    """Per drop: rows, percent fully paid, total debt and total fines."""
    return (
        enriched(tables, "credit_cards_billing")
        .groupBy(*DROP)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.avg(F.col("fully_paid").cast("double")) * 100).alias("pct_fully_paid"),
            F.sum("debt").alias("total_debt"),
            F.sum("fine").alias("total_fine"),
        )
    )


def transfer_stats(tables: Tables) -> DataFrame:
    """Per drop: rows, total fees and total processed value."""
    return (
        enriched(tables, "transactions")
        .groupBy(*DROP)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("cost").alias("total_cost"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def loan_stats(tables: Tables) -> DataFrame:
    """Per drop: rows, the range of loan ages and the total charge."""
    return (
        enriched(tables, "loans")
        .groupBy(*DROP)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
            F.sum("total_cost").alias("total_cost"),
        )
    )
