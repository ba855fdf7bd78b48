"""Named jobs: each takes a SparkSession and the folder holding the landed-data
tables (``<folder>/<table>.parquet``) and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the work itself
lives in ``dropwise.sources``, ``dropwise.operators``, ``dropwise.plans`` and
``dropwise.streaming``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.operators import checks, churn, enrich, forecast, gate, history, insights, ledger, masking, typed as typed_ops
from dropwise.operators import training, user_contract
from dropwise.plans import current_profiles, extract, ingest, replay, revenue
from dropwise.session import new_work_dir
from dropwise.sources import files, landing
from dropwise.sources.tables import Tables
from dropwise.streaming import landing_stream


# An example of a contract given as data: balances, regions and market segments.
SALES_CONTRACT = {
    "customer": {
        "c_nationkey": {"range": [0, 19]},
        "c_acctbal": {"func": "at_least", "min": 100},
        "c_mktsegment": {"enum": ["BUILDING", "FURNITURE", "MACHINERY"], "regex": "[A-Z]{8,9}", "format": "SEGMENT"},
    },
    "supplier": {
        "s_nationkey": {"foreign": "customer.c_nationkey", "range": [5, 24]},
        "s_acctbal": {"foreign": "customer.c_acctbal"},
    },
}


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables.from_parquet(spark, folder)


# --- file listing -----------------------------------------------------------


def dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that belong to one of the five datasets, by name."""
    return landing.dataset_files(_tables(spark, folder).landing_files).select("path", "dataset", "extension")


def file_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset file's drop: folder, feed, date and hour."""
    return landing.file_drop(_tables(spark, folder).landing_files)


def file_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Field separator of each delimited text file, from its first line."""
    return landing.file_delimiter(_tables(spark, folder).landing_files)


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each dataset file has exactly its contract's columns."""
    return landing.header_check(_tables(spark, folder).landing_files)


def file_read_status(spark: SparkSession, folder: str) -> DataFrame:
    """Readable or not, per dataset file, with its row count."""
    return landing.file_read_status(_tables(spark, folder))


def settled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset files unmodified for at least a second before the sweep time."""
    return landing.settled_files(_tables(spark, folder).landing_files)


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset files that landed more than a day after their drop hour."""
    return landing.late_files(_tables(spark, folder).landing_files)


def duplicate_drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """Drops holding more than one file of one dataset."""
    return landing.duplicate_drop_files(_tables(spark, folder).landing_files)


# --- typed rows -------------------------------------------------------------


def _typed(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return typed_ops.typed(_tables(spark, folder).raw(dataset), dataset)


def typed_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Customer profiles with their contract types and drop columns."""
    return _typed(spark, folder, "customer_profiles")


def typed_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Support tickets with their contract types and drop columns."""
    return _typed(spark, folder, "support_tickets")


def typed_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Card bills with their contract types and drop columns."""
    return _typed(spark, folder, "credit_cards_billing")


def typed_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers with their contract types and drop columns."""
    return _typed(spark, folder, "transactions")


def typed_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with their contract types and drop columns."""
    return _typed(spark, folder, "loans")


# --- validation -------------------------------------------------------------


def row_errors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per failing (row, field) over every landed row."""
    return checks.row_errors(_tables(spark, folder))


def type_check(spark: SparkSession, folder: str) -> DataFrame:
    """Values not of their column's type, per file and column."""
    return checks.type_check(_tables(spark, folder))


def range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ages and severities outside their inclusive range."""
    return checks.range_check(_tables(spark, folder))


def enum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Values outside their column's allowed list."""
    return checks.enum_check(_tables(spark, folder))


def id_format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed customer, ticket and bill identifiers."""
    return checks.id_format_check(_tables(spark, folder))


def date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Impossible or malformed dates and billing months."""
    return checks.date_check(_tables(spark, folder))


def non_negative_check(spark: SparkSession, folder: str) -> DataFrame:
    """Money amounts that are negative, not numbers, or missing."""
    return checks.non_negative_check(_tables(spark, folder))


def inherited_check(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ID format on every column that references a customer."""
    return checks.inherited_check(_tables(spark, folder))


def invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking at least one rule, with the failing fields."""
    return checks.invalid_rows(_tables(spark, folder))


def custom_check(spark: SparkSession, folder: str) -> DataFrame:
    """Registered named checks applied to the free-text columns."""
    return checks.custom_check(_tables(spark, folder))


def file_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each dataset file as a whole."""
    return gate.file_gate(_tables(spark, folder))


def error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readable error report of each file rejected for invalid rows."""
    return gate.error_report(_tables(spark, folder))


def rejection_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per rejected file, with the reason and first errors."""
    return gate.rejection_alerts(_tables(spark, folder))


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rule failures per dataset, drop date, field and message."""
    return gate.rejection_reasons(_tables(spark, folder))


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of files rejected for content, with their errors."""
    return gate.quarantine_rows(_tables(spark, folder))


def drop_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets arrived, passed and missing per drop folder."""
    return gate.drop_completeness(_tables(spark, folder))


# --- enrichment -------------------------------------------------------------


def enrich_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted profiles with tenure and loyalty segment."""
    return enrich.enriched_view(_tables(spark, folder), "customer_profiles")


def enrich_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted tickets with their age in days."""
    return enrich.enriched_view(_tables(spark, folder), "support_tickets")


def enrich_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted bills with payment status, debt, lateness and fine."""
    return enrich.enriched_view(_tables(spark, folder), "credit_cards_billing")


def enrich_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transfers with fee and total charged."""
    return enrich.enriched_view(_tables(spark, folder), "transactions")


def enrich_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted loans with age in days and the bank's charge."""
    return enrich.enriched_view(_tables(spark, folder), "loans")


def profile_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop: tenure range and segment counts of accepted profiles."""
    return enrich.profile_stats(_tables(spark, folder))


def ticket_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop: range of ticket ages."""
    return enrich.ticket_stats(_tables(spark, folder))


def billing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop: share fully paid, total debt and fines."""
    return enrich.billing_stats(_tables(spark, folder))


def transfer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop: total fees and total processed value."""
    return enrich.transfer_stats(_tables(spark, folder))


def loan_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop: range of loan ages and total charge."""
    return enrich.loan_stats(_tables(spark, folder))


# --- churn ------------------------------------------------------------------


def last_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Latest outgoing transfer date per sender."""
    return churn.last_transfer(_tables(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted profile rows with their last transfer date."""
    return churn.customer_activity(_tables(spark, folder))


def churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Churn flag per accepted profile row (90 days before 2025-05-19)."""
    return churn.churn_flags(_tables(spark, folder))


def churned_total(spark: SparkSession, folder: str) -> DataFrame:
    """Churned and total customer rows."""
    return churn.churned_total(_tables(spark, folder))


def churn_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per city."""
    return churn.churn_by_city(_tables(spark, folder))


def top_churn_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities with the highest churn rate."""
    return churn.top_churn_cities(_tables(spark, folder))


def churn_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per age band."""
    return churn.churn_by_age_band(_tables(spark, folder))


def churn_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per loyalty segment against the overall rate."""
    return churn.churn_by_segment(_tables(spark, folder))


def late_payment_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn of frequent late payers against the rest."""
    return churn.late_payment_churn(_tables(spark, folder))


def churn_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per customer tier."""
    return churn.churn_by_tier(_tables(spark, folder))


def complaint_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn of customers with support tickets against those without."""
    return churn.complaint_churn(_tables(spark, folder))


def churn_city_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily churn-by-city report over 2025-05-18's raw drops."""
    return churn.churn_city_report(_tables(spark, folder))


# --- current customers and analytics ------------------------------------------


def latest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Latest accepted profile of each customer."""
    return insights.latest_profiles(_tables(spark, folder))


def arpu_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Average revenue per customer by tier, city and overall."""
    return insights.arpu_by_group(_tables(spark, folder))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month and source."""
    return insights.revenue_by_month(_tables(spark, folder))


def transfer_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly active senders, transfers and volume with their changes."""
    return insights.transfer_trend(_tables(spark, folder))


def approx_active_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct senders per month."""
    return insights.approx_active_senders(_tables(spark, folder))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per current customer."""
    return insights.customer_360(_tables(spark, folder))


def debt_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Card debt, fines and lateness per customer."""
    return insights.debt_by_customer(_tables(spark, folder))


def complaints_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Support load per month and complaint category."""
    return insights.complaints_by_category(_tables(spark, folder))


def loan_exposure_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Loan volume and charges per type and month."""
    return insights.loan_exposure_by_type(_tables(spark, folder))


def churn_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every lapse of more than 90 days in a customer's sending, and when it ended."""
    return history.churn_spells(_tables(spark, folder))


def churn_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each customer active before 2025-02-18 has stopped sending money."""
    return forecast.churn_forecast(_tables(spark, folder))


def churn_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of active customers at past dates, and whether they then churned."""
    table = training.TrainingTable(new_work_dir(spark, "churn-training"))
    table.add(_tables(spark, folder))
    return table.read(spark)


def churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much each trait changes the odds of churning when the others are equal."""
    return training.churn_drivers(training.customer_states(_tables(spark, folder)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each account-opening month's customers who still send money."""
    return history.cohort_retention(_tables(spark, folder))


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each version of a customer's city, product and tier, with its time span."""
    return history.profile_history(_tables(spark, folder))


# --- masking ----------------------------------------------------------------


def mask_text(spark: SparkSession, folder: str) -> DataFrame:
    """Loan reasons shifted by three letters."""
    return masking.mask_text(_tables(spark, folder)["loans_raw"])


def unmask_text(spark: SparkSession, folder: str) -> DataFrame:
    """Loan reasons shifted back by three letters."""
    return masking.unmask_text(_tables(spark, folder)["loans_raw"])


def recover_shift_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Best shift key and recovered text of every loan reason."""
    return masking.recover_shift_keys(_tables(spark, folder))


def drop_shift_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Shift key of each loans file, where its rows agree."""
    return masking.drop_shift_keys(_tables(spark, folder))


def mask_loan_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted loan reasons masked with one key per drop (seed 42)."""
    return masking.mask_loan_reasons(_tables(spark, folder))


# --- ledger, runs and streams -------------------------------------------------


def ingest_ledger_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per folder and dataset, folded from the ledger."""
    return ledger.ledger_state(_tables(spark, folder).folder_status)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """new, resume or skip per dataset file given the ledger."""
    t = _tables(spark, folder)
    return ledger.pending_files(t.landing_files, t.folder_status)


def day_drop_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readable profile and transfer files of 2025-05-18's drops."""
    return landing.day_drop_rows(_tables(spark, folder))


def _warehouse(spark: SparkSession, purpose: str) -> ingest.Warehouse:
    return ingest.Warehouse(new_work_dir(spark, purpose))


def ingest_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every pending file into a new warehouse; per-file outcomes."""
    t = _tables(spark, folder)
    return ingest.ingest_backfill(t, _warehouse(spark, "backfill"), earlier_ledger=t.folder_status)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill outcomes summed per dataset and drop."""
    t = _tables(spark, folder)
    return ingest.run_summary(ingest.backfill_outcomes(t, t.folder_status))


def reprocess_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Re-ingest the first drop folder, ignoring the ledger."""
    t = _tables(spark, folder)
    drop = ingest.smallest_drop_folder(t.landing_files)
    return ingest.reprocess_drop(t, _warehouse(spark, "reprocess"), drop)


def publish_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write every accepted file; rows written per partition."""
    return ingest.publish_partitions(_tables(spark, folder), _warehouse(spark, "publish"))


def ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read sent files from their bytes into new raw tables; every record with its file and number."""
    sent = spark.read.parquet(os.path.join(folder, "sent_files.parquet"))
    records = files.write_landed_tables(sent, new_work_dir(spark, "landed"))
    return records.where(F.col("line_no").isNotNull()).select("source_file", "line_no", "dataset", "fields")


def _sent_files(folder: str) -> str:
    return os.path.join(folder, "sent_files.parquet")


def watch_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest sent files from their bytes as a stream; per-file outcomes."""
    root = new_work_dir(spark, "watch-landing")
    warehouse = ingest.Warehouse(os.path.join(root, "warehouse"))
    landing_stream.watch_landing(spark, _sent_files(folder), landing_stream.StreamDirs(root), warehouse)
    return landing_stream.read_outcomes(spark, warehouse)


def current_profiles_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of current customers after the sent files were ingested."""
    root = new_work_dir(spark, "current-profiles")
    current = current_profiles.CurrentProfiles(os.path.join(root, "current"))
    t = _tables(spark, folder)
    current.upsert(t, gate.judged(t, "customer_profiles"))
    warehouse = ingest.Warehouse(os.path.join(root, "warehouse"))
    landing_stream.watch_landing(spark, _sent_files(folder), landing_stream.StreamDirs(root), warehouse, current)
    return current.read(spark).select(*insights.PROFILE_COLUMNS)


def analyst_extract(spark: SparkSession, folder: str, secret: str = "test secret") -> DataFrame:
    """Write the accepted data with tokens in place of customers; the tokens of each row."""
    return extract.write_extract(_tables(spark, folder), new_work_dir(spark, "extract"), secret)


def restate_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue as first published and after the sent files were counted in."""
    root = new_work_dir(spark, "revenue")
    published = revenue.StoredRevenue(os.path.join(root, "revenue"))
    t = _tables(spark, folder)
    published.upsert(t, gate.judged(t, *insights.REVENUE_DATASETS))
    first = published.newest(spark)
    warehouse = ingest.Warehouse(os.path.join(root, "warehouse"))
    landing_stream.watch_landing(spark, _sent_files(folder), landing_stream.StreamDirs(root), warehouse, published)
    return published.restated(spark, since=first)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed files, then the corrected versions of quarantined ones."""
    t = _tables(spark, folder)
    warehouse = _warehouse(spark, "replay")
    ingest.run_ingestion(t, t.landing_files, warehouse)
    return replay.replay_quarantine(spark.read.parquet(_sent_files(folder)), warehouse)


def validate_contract(spark: SparkSession, folder: str, contract: dict = SALES_CONTRACT) -> DataFrame:
    """Rule failures of customers and suppliers under a contract given as data."""
    tables = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in contract}
    return user_contract.validate(tables, contract)


def _listing(folder: str) -> str:
    return os.path.join(folder, "landing_files.parquet")


def stream_last_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Last transfer per sender, kept up to date by a stream of landed files."""
    t = _tables(spark, folder)
    dirs = landing_stream.StreamDirs(new_work_dir(spark, "stream-last-transfer"))
    landing_stream.stream_last_transfer(t, _listing(folder), dirs)
    return landing_stream.read_last_transfer(spark, dirs)


def stream_rejection_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejection alerts raised by a stream of landed files."""
    t = _tables(spark, folder)
    dirs = landing_stream.StreamDirs(new_work_dir(spark, "stream-alerts"))
    landing_stream.stream_rejection_alerts(t, _listing(folder), dirs)
    return landing_stream.read_alerts(spark, dirs)


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous ingestion of landed files; per-file outcomes of all batches."""
    t = _tables(spark, folder)
    root = new_work_dir(spark, "stream-ingest")
    dirs = landing_stream.StreamDirs(root)
    warehouse = ingest.Warehouse(os.path.join(root, "warehouse"))
    landing_stream.stream_ingest(t, _listing(folder), dirs, warehouse, earlier_ledger=t.folder_status)
    return landing_stream.read_outcomes(spark, warehouse)
