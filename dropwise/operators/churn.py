"""Churn: customers who stopped sending money.

A customer row is churned when its customer sent no transfer for more than
``threshold`` days before the report date, or never sent one. Receiving money
is not activity. Every profile row counts, so a customer listed in several
drops counts once per listing, as the daily reports do.

The last date per sender is a grouped maximum, aggregated partially on each
task before the shuffle, so one very active sender (a payroll account) costs
one row per task. These dates are stored before the profiles are joined with
them: only a join without an aggregation in its own stage lets adaptive
execution split a customer with very many profile rows between tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.functions.parse import parse_date
from dropwise.functions import paths
from dropwise.operators.enrich import enriched
from dropwise.operators.gate import accepted_rows, judged
from dropwise.operators.typed import typed
from dropwise.session import stored
from dropwise.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2025, 5, 19)
DEFAULT_THRESHOLD = 90
DEFAULT_TOP_N = 10

# Age bands of the churn report, as (label, lowest age, highest age).
AGE_BANDS = (("18-29", 18, 29), ("30-39", 30, 39), ("40-49", 40, 49), ("50-59", 50, 59), ("60+", 60, None))


def last_transfer_of(transfers: DataFrame) -> DataFrame:
    """Latest transaction_date per sender, as (customer_id, last_transfer_date)."""
    return transfers.groupBy(F.col("sender").alias("customer_id")).agg(
        F.max("transaction_date").alias("last_transfer_date")
    )


def last_transfer(tables: Tables, gate: DataFrame | None = None) -> DataFrame:
    """Latest outgoing transfer date per sender over all accepted transfers."""
    rows = typed(accepted_rows(tables, "transactions", gate), "transactions")
    return last_transfer_of(rows)


def customer_activity(tables: Tables, gate: DataFrame | None = None) -> DataFrame:
    """Each accepted profile row with its customer's last transfer date."""
    gate = judged(tables, "customer_profiles", "transactions") if gate is None else gate
    profiles = typed(accepted_rows(tables, "customer_profiles", gate), "customer_profiles")
    last = stored(last_transfer(tables, gate), "last-transfers")
    return profiles.join(last, "customer_id", "left").select(
        "source_file", "line_no", "customer_id", "city", "last_transfer_date"
    )


def churn_flag(last_date: Column, as_of: dt.date, threshold: int) -> tuple[Column, Column]:
    """(days_inactive, churned) for a last transfer date."""
    days = F.datediff(F.lit(as_of), last_date)
    churned = ((days > threshold) | days.isNull()).cast("int")
    return days, churned


def flag_churn(activity: DataFrame, as_of: dt.date = DEFAULT_AS_OF, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    days, churned = churn_flag(F.col("last_transfer_date"), as_of, threshold)
    return activity.withColumn("days_inactive", days).withColumn("churned", churned)


def churn_flags(
    tables: Tables, as_of: dt.date = DEFAULT_AS_OF, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Churn flag per accepted profile row."""
    return flag_churn(customer_activity(tables), as_of, threshold).select(
        "source_file", "line_no", "customer_id", "city", "days_inactive", "churned"
    )


def churn_measures(flags: DataFrame, *keys: str | Column) -> DataFrame:
    """churned_customers, total_customers and churn_rate per group."""
    return flags.groupBy(*keys).agg(
        F.sum("churned").cast("bigint").alias("churned_customers"),
        F.count(F.lit(1)).alias("total_customers"),
    ).withColumn("churn_rate", F.col("churned_customers") / F.col("total_customers"))


def churned_total(tables: Tables) -> DataFrame:
    """Churned rows, all rows and their ratio, as one row."""
    flags = churn_flags(tables)
    return flags.agg(
        F.coalesce(F.sum("churned"), F.lit(0)).cast("bigint").alias("churned"),
        F.count(F.lit(1)).alias("customers"),
    ).withColumn("churn_rate", F.try_divide(F.col("churned"), F.nullif(F.col("customers"), F.lit(0))))


def churn_by_city_of(flags: DataFrame) -> DataFrame:
    return churn_measures(flags.where(F.col("city").isNotNull()), "city")


def churn_by_city(tables: Tables) -> DataFrame:
    """Churn rate per city as written; null cities are dropped."""
    return churn_by_city_of(churn_flags(tables))


def top_by_rate(by_city: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n cities with the highest churn rate, ties by city."""
    return by_city.orderBy(F.col("churn_rate").desc(), F.col("city").asc()).limit(n)


def top_churn_cities(tables: Tables, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n cities with the highest churn rate, ranked from 1."""
    top = top_by_rate(churn_by_city(tables), n)
    # The ranking runs over at most n rows, after the limit.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("churn_rate").desc(), F.col("city").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "city", "churned_customers", "total_customers", "churn_rate"
    )


def age_band(age: Column) -> Column:
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def churn_by_age_band(tables: Tables) -> DataFrame:
    """Churn rate per age band of the churn report."""
    gate = judged(tables, "customer_profiles", "transactions")
    profiles = typed(accepted_rows(tables, "customer_profiles", gate), "customer_profiles")
    flags = flag_churn(profiles.join(last_transfer(tables, gate), "customer_id", "left"))
    banded = flags.withColumn("age_band", age_band(F.col("age"))).where(F.col("age_band").isNotNull())
    return churn_measures(banded, "age_band")


def churn_by_segment(tables: Tables) -> DataFrame:
    """Churn rate per loyalty segment and its ratio to the overall rate."""
    gate = judged(tables, "customer_profiles", "transactions")
    profiles = enriched(tables, "customer_profiles", gate)
    flags = flag_churn(profiles.join(last_transfer(tables, gate), "customer_id", "left"))
    per_segment = churn_measures(flags, "customer_segment")
    # The overall rate is the ratio of the per-segment sums; a window over the
    # (at most three) segment rows avoids a second pass over the profiles.
    from pyspark.sql import Window

    everything = Window.partitionBy()
    overall = F.sum("churned_customers").over(everything) / F.sum("total_customers").over(everything)
    return per_segment.withColumn(
        "rate_vs_overall", F.try_divide(F.col("churn_rate"), F.nullif(overall, F.lit(0.0)))
    )


def churn_against_count(
    flags: DataFrame, counts: DataFrame, count_col: str, threshold: int, high: str, low: str, group_col: str
) -> DataFrame:
    """Churn of rows whose customer has ``count_col`` >= threshold against the rest.

    ``counts`` has one row per customer_id (missing customers count 0). One
    aggregation gives each group and, in the grand-total grouping set, the
    Pearson correlation of the count with ``churned`` over all rows, from
    Spark's stable one-pass covariance and variances (null when either side
    is constant); a window over the (at most three) result rows copies it onto
    both group rows.
    """
    rows = (
        flags.join(counts, "customer_id", "left")
        .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint"))
        .withColumn(group_col, F.when(F.col(count_col) >= threshold, F.lit(high)).otherwise(F.lit(low)))
    )
    x, y = F.col(count_col).cast("double"), F.col("churned").cast("double")
    agg = rows.groupingSets([[group_col], []], group_col).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("churned").cast("bigint").alias("churned"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.grouping_id().alias("gid"),
    ).withColumn(
        "r",
        F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.try_divide("cxy", F.sqrt(F.col("vx") * F.col("vy")))),
    )
    from pyspark.sql import Window

    overall = F.max(F.when(F.col("gid") == 1, F.col("r"))).over(Window.partitionBy())
    return (
        agg.withColumn("correlation", overall)
        .where(F.col("gid") == 0)
        .select(
            group_col,
            "customers",
            "churned",
            (F.col("churned") / F.col("customers")).alias("churn_rate"),
            "correlation",
        )
    )


def _profile_flags(tables: Tables, gate: DataFrame) -> DataFrame:
    profiles = typed(accepted_rows(tables, "customer_profiles", gate), "customer_profiles")
    return flag_churn(profiles.join(last_transfer(tables, gate), "customer_id", "left"))


def late_payment_churn(tables: Tables, late_bills_threshold: int = 5) -> DataFrame:
    """Churn of customers with many late bills against the rest, with correlation."""
    gate = judged(tables, "customer_profiles", "transactions", "credit_cards_billing")
    late = (
        enriched(tables, "credit_cards_billing", gate)
        .groupBy("customer_id")
        .agg(F.count_if(F.col("late_days") > 0).alias("late_bills"))
    )
    return churn_against_count(
        _profile_flags(tables, gate), late, "late_bills", late_bills_threshold,
        "five_or_more", "fewer_than_five", "late_group",
    )


def complaint_churn(tables: Tables) -> DataFrame:
    """Do customers who complain churn more? Customers with accepted support
    tickets against those without, with the correlation of ticket count and churn."""
    gate = judged(tables, "customer_profiles", "transactions", "support_tickets")
    tickets = (
        typed(accepted_rows(tables, "support_tickets", gate), "support_tickets")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    return churn_against_count(
        _profile_flags(tables, gate), tickets, "tickets", 1, "with_complaints", "without_complaints", "complaint_group"
    )


def churn_by_tier(tables: Tables) -> DataFrame:
    """Churn rate per customer tier (Gold, Platinum, Silver)."""
    gate = judged(tables, "customer_profiles", "transactions")
    return churn_measures(_profile_flags(tables, gate), "customer_tier")


def day_rows(tables: Tables, dataset: str, day: dt.date) -> DataFrame:
    """Raw rows of files whose drop date is ``day``, any feed and hour.

    The date folder appears in every such path, which gives a cheap scan-side
    pre-filter before the exact test on the parsed drop date.
    """
    raw = tables.raw(dataset)
    return raw.where(F.col("source_file").contains(f"/{day.isoformat()}/")).where(
        paths.drop_date("source_file") == F.lit(day)
    )


def churn_city_report(
    tables: Tables,
    day: dt.date = dt.date(2025, 5, 18),
    threshold: int = DEFAULT_THRESHOLD,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Daily report: churn by city over one day's raw, unvalidated drops."""
    profiles = day_rows(tables, "customer_profiles", day).select("customer_id", "city")
    transfers = day_rows(tables, "transactions", day).select(
        "sender", parse_date("transaction_date").alias("transaction_date")
    )
    last = last_transfer_of(transfers.where(F.col("transaction_date").isNotNull()))
    activity = profiles.join(last, "customer_id", "left")
    flags = flag_churn(activity, day, threshold)
    return top_by_rate(churn_by_city_of(flags), top_n)
