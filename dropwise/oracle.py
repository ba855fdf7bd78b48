"""SQL statements of what each job returns, by job name.

DuckDB SQL over the landed-data tables, each registered as a view under its
own name, stating what a job returns. Tests run both and compare; the SQL
itself lives next to each job's code.
"""

from __future__ import annotations

from dropwise.operators import enrich_sql as E
from dropwise.operators import history_sql as H
from dropwise.operators import insights_sql as I
from dropwise.operators import masking_sql as M
from dropwise.operators import validation_sql as V
from dropwise.plans import ingest_sql as P
from dropwise.sources import landing_sql as L

ORACLE_SQL: dict[str, str] = {
    "dataset_files": L.DATASET_FILES_SQL,
    "file_drop": L.FILE_DROP_SQL,
    "file_delimiter": L.FILE_DELIMITER_SQL,
    "header_check": L.HEADER_CHECK_SQL,
    "file_read_status": L.FILE_READ_STATUS_SQL,
    "settled_files": L.SETTLED_FILES_SQL,
    "late_files": L.LATE_FILES_SQL,
    "duplicate_drop_files": L.DUPLICATE_DROP_FILES_SQL,
    "typed_profiles": V.TYPED_PROFILES_SQL,
    "typed_tickets": V.TYPED_TICKETS_SQL,
    "typed_bills": V.TYPED_BILLS_SQL,
    "typed_transfers": V.TYPED_TRANSFERS_SQL,
    "typed_loans": V.TYPED_LOANS_SQL,
    "row_errors": V.ROW_ERRORS_SQL,
    "type_check": V.TYPE_CHECK_SQL,
    "range_check": V.RANGE_CHECK_SQL,
    "enum_check": V.ENUM_CHECK_SQL,
    "id_format_check": V.ID_FORMAT_CHECK_SQL,
    "date_check": V.DATE_CHECK_SQL,
    "non_negative_check": V.NON_NEGATIVE_CHECK_SQL,
    "inherited_check": V.INHERITED_CHECK_SQL,
    "invalid_rows": V.INVALID_ROWS_SQL,
    "file_gate": V.FILE_GATE_SQL,
    "error_report": V.ERROR_REPORT_SQL,
    "rejection_alerts": V.REJECTION_ALERTS_SQL,
    "rejection_reasons": V.REJECTION_REASONS_SQL,
    "quarantine_rows": V.QUARANTINE_ROWS_SQL,
    "drop_completeness": V.DROP_COMPLETENESS_SQL,
    "enrich_profiles": E.ENRICH_PROFILES_SQL,
    "enrich_tickets": E.ENRICH_TICKETS_SQL,
    "enrich_bills": E.ENRICH_BILLS_SQL,
    "enrich_transfers": E.ENRICH_TRANSFERS_SQL,
    "enrich_loans": E.ENRICH_LOANS_SQL,
    "profile_stats": E.PROFILE_STATS_SQL,
    "ticket_stats": E.TICKET_STATS_SQL,
    "billing_stats": E.BILLING_STATS_SQL,
    "transfer_stats": E.TRANSFER_STATS_SQL,
    "loan_stats": E.LOAN_STATS_SQL,
    "last_transfer": E.LAST_TRANSFER_SQL,
    "customer_activity": E.CUSTOMER_ACTIVITY_SQL,
    "churn_flags": E.CHURN_FLAGS_SQL,
    "churned_total": E.CHURNED_TOTAL_SQL,
    "churn_by_city": E.CHURN_BY_CITY_SQL,
    "top_churn_cities": E.TOP_CHURN_CITIES_SQL,
    "churn_by_age_band": E.CHURN_BY_AGE_BAND_SQL,
    "churn_by_segment": E.CHURN_BY_SEGMENT_SQL,
    "late_payment_churn": E.LATE_PAYMENT_CHURN_SQL,
    "churn_city_report": E.CHURN_CITY_REPORT_SQL,
    "churn_by_tier": E.CHURN_BY_TIER_SQL,
    "complaint_churn": E.COMPLAINT_CHURN_SQL,
    "latest_profiles": I.LATEST_PROFILES_SQL,
    "arpu_by_group": I.ARPU_BY_GROUP_SQL,
    "revenue_by_month": I.REVENUE_BY_MONTH_SQL,
    "transfer_trend": I.TRANSFER_TREND_SQL,
    "customer_360": I.CUSTOMER_360_SQL,
    "debt_by_customer": I.DEBT_BY_CUSTOMER_SQL,
    "complaints_by_category": I.COMPLAINTS_BY_CATEGORY_SQL,
    "loan_exposure_by_type": I.LOAN_EXPOSURE_BY_TYPE_SQL,
    "churn_spells": H.CHURN_SPELLS_SQL,
    "churn_training_table": H.CHURN_TRAINING_TABLE_SQL,
    "cohort_retention": H.COHORT_RETENTION_SQL,
    "mask_text": M.MASK_TEXT_SQL,
    "unmask_text": M.UNMASK_TEXT_SQL,
    "recover_shift_keys": M.RECOVER_SHIFT_KEYS_SQL,
    "drop_shift_keys": M.DROP_SHIFT_KEYS_SQL,
    "ingest_ledger_state": P.INGEST_LEDGER_STATE_SQL,
    "pending_files": P.PENDING_FILES_SQL,
    "ingest_backfill": P.INGEST_BACKFILL_SQL,
    "run_summary": P.RUN_SUMMARY_SQL,
    "reprocess_drop": P.REPROCESS_DROP_SQL,
    "publish_partitions": P.PUBLISH_PARTITIONS_SQL,
    "day_drop_rows": P.DAY_DROP_ROWS_SQL,
    # A stream's final result equals its batch counterpart's.
    "stream_last_transfer": E.LAST_TRANSFER_SQL,
    "stream_rejection_alerts": V.REJECTION_ALERTS_SQL,
    "ingest_stream": P.INGEST_BACKFILL_SQL,
}
