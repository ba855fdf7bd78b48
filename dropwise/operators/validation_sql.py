"""DuckDB SQL stating what the typing, validation and gate jobs return.

The rules are written out here one field at a time, independently of the
contract objects the Spark jobs use, so the comparison checks both.
"""

from __future__ import annotations

from dropwise.sources.landing_sql import (
    DATASET_FILES_CTE,
    HEADER_CTE,
    RAW_COUNTS_CTE,
    sql_date,
    sql_drop,
    sql_float,
    sql_int,
    sql_month,
    with_ctes,
)

# (dataset, raw table, field, contract position, failing-value predicate, message)
_CUST = "NOT coalesce(regexp_matches({c}, '^CUST\\p{{Nd}}{{6}}$'), false)"
_CUST_MSG = "has an invalid format (CUST{i:06d})"


def _enum(values: list[str]) -> str:
    return "NOT coalesce({c} IN (" + ", ".join("'" + v + "'" for v in values) + "), false)"


_DATE = "{d} IS NULL"
_AMOUNT_F = "NOT coalesce({f} >= 0 AND NOT isnan({f}), false)"
_AMOUNT_I = "NOT coalesce({i} >= 0, false)"

FIELD_RULES = [
    ("customer_profiles", "profiles_raw", "customer_id", 0, _CUST, _CUST_MSG),
    ("customer_profiles", "profiles_raw", "gender", 2, _enum(["Male", "Female"]), "is an invalid choice"),
    ("customer_profiles", "profiles_raw", "age", 3, "NOT coalesce({i} BETWEEN 18 AND 80, false)",
     "is an invalid range(18, 81)"),
    ("customer_profiles", "profiles_raw", "account_open_date", 5, _DATE, "is an invalid date"),
    ("customer_profiles", "profiles_raw", "product_type", 6, _enum(["CreditCard", "Savings", "PremiumAccount"]),
     "is an invalid choice"),
    ("customer_profiles", "profiles_raw", "customer_tier", 7, _enum(["Gold", "Platinum", "Silver"]),
     "is an invalid choice"),
    ("support_tickets", "tickets_raw", "ticket_id", 0,
     "NOT coalesce(regexp_matches({c}, '^TICKET\\p{{Nd}}{{6}}$'), false)", "has an invalid format (TICKET{i:06d})"),
    ("support_tickets", "tickets_raw", "customer_id", 1, _CUST, _CUST_MSG),
    ("support_tickets", "tickets_raw", "complaint_category", 2, _enum([
        "Unauthorized Transaction", "Delayed Refund", "Card Not Working", "Loan Application Rejected",
        "Account Locked", "Incorrect Charges", "Mobile App Issues", "Poor Customer Service",
        "ATM Withdrawal Failed", "KYC Verification Delay"]), "is an invalid choice"),
    ("support_tickets", "tickets_raw", "complaint_date", 3, _DATE, "is an invalid date"),
    ("support_tickets", "tickets_raw", "severity", 4, "NOT coalesce({i} BETWEEN 0 AND 10, false)",
     "is an invalid range(0, 11)"),
    ("credit_cards_billing", "bills_raw", "bill_id", 0,
     "NOT coalesce(regexp_matches({c}, '^BILL\\p{{Nd}}{{7}}$'), false)", "has an invalid format (BILL{i:07d})"),
    ("credit_cards_billing", "bills_raw", "customer_id", 1, _CUST, _CUST_MSG),
    ("credit_cards_billing", "bills_raw", "month", 2, "{m} IS NULL", "is an invalid date"),
    ("credit_cards_billing", "bills_raw", "amount_due", 3, _AMOUNT_F, "is a negative number"),
    ("credit_cards_billing", "bills_raw", "amount_paid", 4, _AMOUNT_F, "is a negative number"),
    ("credit_cards_billing", "bills_raw", "payment_date", 5, _DATE, "is an invalid date"),
    ("transactions", "transfers_raw", "sender", 0, _CUST, _CUST_MSG),
    ("transactions", "transfers_raw", "receiver", 1, _CUST, _CUST_MSG),
    ("transactions", "transfers_raw", "transaction_amount", 2, _AMOUNT_I, "is a negative number"),
    ("transactions", "transfers_raw", "transaction_date", 3, _DATE, "is an invalid date"),
    ("loans", "loans_raw", "customer_id", 0, _CUST, _CUST_MSG),
    ("loans", "loans_raw", "loan_type", 1, _enum([
        "Personal Loan", "Auto Loan", "Home Loan", "Credit Card Loan", "Education Loan", "Business Loan",
        "Medical Loan", "Travel Loan", "Top-Up Loan", "Loan Against Deposit"]), "is an invalid choice"),
    ("loans", "loans_raw", "amount_utilized", 2, _AMOUNT_I, "is a negative number"),
    ("loans", "loans_raw", "utilization_date", 3, _DATE, "is an invalid date"),
]


def _failing(pred: str, field: str) -> str:
    return pred.format(c=field, i=sql_int(field), f=sql_float(field), d=sql_date(field), m=sql_month(field))


def _errors_select(rows) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT source_file, line_no, '{field}' AS field, '{ds}' AS dataset, {field} AS value, "
        f"'{msg}' AS message, {pos} AS pos FROM {table} WHERE {_failing(pred, field)}"
        for ds, table, field, pos, pred, msg in rows
    )


ERRORS_CTE = "\nerrors AS (\n  " + _errors_select(FIELD_RULES) + "\n)"

_CHECK_COLUMNS = "SELECT source_file, line_no, field, value, message FROM errors"

ROW_ERRORS_SQL = with_ctes(ERRORS_CTE) + "SELECT source_file, line_no, field, dataset, value, message FROM errors"

RANGE_CHECK_SQL = with_ctes(ERRORS_CTE) + _CHECK_COLUMNS + " WHERE field IN ('age', 'severity')"

ENUM_CHECK_SQL = (
    with_ctes(ERRORS_CTE)
    + _CHECK_COLUMNS
    + " WHERE field IN ('gender', 'product_type', 'customer_tier', 'complaint_category', 'loan_type')"
)

ID_FORMAT_CHECK_SQL = (
    with_ctes(ERRORS_CTE)
    + _CHECK_COLUMNS
    + " WHERE (dataset = 'customer_profiles' AND field = 'customer_id') OR field IN ('ticket_id', 'bill_id')"
)

DATE_CHECK_SQL = (
    with_ctes(ERRORS_CTE)
    + _CHECK_COLUMNS
    + " WHERE field IN ('account_open_date', 'complaint_date', 'payment_date', 'transaction_date',"
    + " 'utilization_date', 'month')"
)

NON_NEGATIVE_CHECK_SQL = (
    with_ctes(ERRORS_CTE)
    + _CHECK_COLUMNS
    + " WHERE field IN ('amount_due', 'amount_paid', 'transaction_amount', 'amount_utilized')"
)

INHERITED_CHECK_SQL = (
    with_ctes(ERRORS_CTE)
    + _CHECK_COLUMNS
    + " WHERE (dataset <> 'customer_profiles' AND field = 'customer_id') OR field IN ('sender', 'receiver')"
)

INVALID_ROWS_SQL = (
    with_ctes(ERRORS_CTE)
    + """
SELECT source_file, line_no, dataset, count(*) AS errors, list(field ORDER BY pos) AS fields
FROM errors GROUP BY source_file, line_no, dataset
"""
)

_TYPE_RULES = [
    ("customer_profiles", "profiles_raw", "age", "int"),
    ("customer_profiles", "profiles_raw", "account_open_date", "date"),
    ("support_tickets", "tickets_raw", "complaint_date", "date"),
    ("support_tickets", "tickets_raw", "severity", "int"),
    ("credit_cards_billing", "bills_raw", "month", "month"),
    ("credit_cards_billing", "bills_raw", "amount_due", "float"),
    ("credit_cards_billing", "bills_raw", "amount_paid", "float"),
    ("credit_cards_billing", "bills_raw", "payment_date", "date"),
    ("transactions", "transfers_raw", "transaction_amount", "int"),
    ("transactions", "transfers_raw", "transaction_date", "date"),
    ("loans", "loans_raw", "amount_utilized", "int"),
    ("loans", "loans_raw", "utilization_date", "date"),
]
_PARSE = {"int": sql_int, "float": sql_float, "date": sql_date, "month": sql_month}

TYPE_CHECK_SQL = "SELECT source_file, field, dataset, count(*) AS bad_values, min(line_no) AS first_line FROM (\n  " + (
    "\n  UNION ALL ".join(
        f"SELECT source_file, line_no, '{field}' AS field, '{ds}' AS dataset FROM {table} "
        f"WHERE {field} IS NOT NULL AND {_PARSE[kind](field)} IS NULL"
        for ds, table, field, kind in _TYPE_RULES
    )
) + "\n) GROUP BY source_file, field, dataset"

# --- typed rows ---------------------------------------------------------------

TYPED_PROFILES_SQL = f"""
SELECT source_file, line_no, customer_id, name, gender, {sql_int('age')} AS age, city,
       {sql_date('account_open_date')} AS account_open_date, product_type, customer_tier, {sql_drop('source_file')}
FROM profiles_raw"""

TYPED_TICKETS_SQL = f"""
SELECT source_file, line_no, ticket_id, customer_id, complaint_category,
       {sql_date('complaint_date')} AS complaint_date, {sql_int('severity')} AS severity, {sql_drop('source_file')}
FROM tickets_raw"""

TYPED_BILLS_SQL = f"""
SELECT source_file, line_no, bill_id, customer_id, month, {sql_float('amount_due')} AS amount_due,
       {sql_float('amount_paid')} AS amount_paid, {sql_date('payment_date')} AS payment_date, {sql_drop('source_file')}
FROM bills_raw"""

TYPED_TRANSFERS_SQL = f"""
SELECT source_file, line_no, sender, receiver, {sql_int('transaction_amount')} AS transaction_amount,
       {sql_date('transaction_date')} AS transaction_date, {sql_drop('source_file')}
FROM transfers_raw"""

TYPED_LOANS_SQL = f"""
SELECT source_file, line_no, customer_id, loan_type, {sql_int('amount_utilized')} AS amount_utilized,
       {sql_date('utilization_date')} AS utilization_date, loan_reason, {sql_drop('source_file')}
FROM loans_raw"""

# --- the gate -------------------------------------------------------------------

GATE_CTE = """
file_stats AS (
  SELECT r.dataset, r.source_file, r.rows, coalesce(b.bad, 0) AS invalid_rows
  FROM raw_counts r LEFT JOIN (
    SELECT dataset, source_file, count(DISTINCT line_no) AS bad FROM errors GROUP BY dataset, source_file
  ) b ON b.dataset = r.dataset AND b.source_file = r.source_file
),
gate AS (
  SELECT f.path, f.dataset, f.folder, f.feed, f.ingest_date, f.ingest_hour,
    coalesce(s.rows, 0) AS rows, coalesce(s.invalid_rows, 0) AS invalid_rows,
    CASE WHEN f.extension NOT IN ('csv', 'txt', 'json') THEN 'unsupported'
         WHEN f.head_text IS NULL THEN 'unreadable'
         WHEN f.size_bytes = 0 THEN 'empty'
         WHEN h.path IS NULL OR len(h.missing) > 0 OR len(h.extra) > 0 THEN 'header'
         WHEN coalesce(s.rows, 0) = 0 THEN 'no rows'
         WHEN s.invalid_rows > 0 THEN 'invalid rows'
    END AS reason
  FROM dataset_files f
  LEFT JOIN header_check h ON h.path = f.path
  LEFT JOIN file_stats s ON s.source_file = f.path AND s.dataset = f.dataset
),
passing AS (SELECT path, dataset, feed, ingest_date, ingest_hour FROM gate WHERE reason IS NULL)"""

GATE_CTES = (DATASET_FILES_CTE, HEADER_CTE, RAW_COUNTS_CTE, ERRORS_CTE, GATE_CTE)

FILE_GATE_SQL = with_ctes(*GATE_CTES) + "SELECT path, dataset, folder, reason IS NULL AS passed, reason FROM gate"

_REPORT_VALUE = "coalesce(e.value, 'nan')"

ERROR_REPORT_SQL = (
    with_ctes(*GATE_CTES)
    + f"""
, row_text AS (
  SELECT e.source_file, e.line_no, count(*) AS errors,
    '\n' || 'Row (' || e.line_no || ')' || '\n' ||
    string_agg('  - ' || e.field || ': "' || {_REPORT_VALUE} || '" ' || e.message || '.', '\n' ORDER BY e.pos) AS text
  FROM errors e JOIN gate g ON g.path = e.source_file AND g.dataset = e.dataset AND g.reason = 'invalid rows'
  GROUP BY e.source_file, e.line_no
)
SELECT source_file AS path, count(*) AS rows, sum(errors) AS errors,
       string_agg(text, '\n' ORDER BY line_no) AS report
FROM row_text GROUP BY source_file
"""
)

REJECTION_ALERTS_SQL = (
    with_ctes(*GATE_CTES)
    + f"""
, bad AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.source_file ORDER BY e.line_no, e.pos) AS rn
  FROM errors e JOIN gate g ON g.path = e.source_file AND g.dataset = e.dataset AND g.reason = 'invalid rows'
),
per_file AS (
  SELECT source_file, count(*) AS errors,
    list('Row (' || line_no || ') ' || field || ': "' || coalesce(value, 'nan') || '" ' || message ORDER BY rn)
      FILTER (WHERE rn <= 10) AS first_errors
  FROM bad GROUP BY source_file
)
SELECT g.path AS subject, g.reason, coalesce(p.errors, 0) AS errors,
       coalesce(p.first_errors, []::VARCHAR[]) AS first_errors
FROM gate g LEFT JOIN per_file p ON p.source_file = g.path
WHERE g.reason IS NOT NULL
"""
)

REJECTION_REASONS_SQL = (
    with_ctes(DATASET_FILES_CTE, ERRORS_CTE)
    + """
SELECT e.dataset, f.ingest_date, e.field, e.message, count(*) AS errors,
       count(DISTINCT (e.source_file, e.line_no)) AS rows, count(DISTINCT e.source_file) AS files
FROM errors e LEFT JOIN dataset_files f ON f.path = e.source_file AND f.dataset = e.dataset
GROUP BY e.dataset, f.ingest_date, e.field, e.message
"""
)

_RAW_ROWS = """
raw_rows AS (
  SELECT 'customer_profiles' AS dataset, source_file, line_no FROM profiles_raw
  UNION ALL SELECT 'support_tickets', source_file, line_no FROM tickets_raw
  UNION ALL SELECT 'credit_cards_billing', source_file, line_no FROM bills_raw
  UNION ALL SELECT 'transactions', source_file, line_no FROM transfers_raw
  UNION ALL SELECT 'loans', source_file, line_no FROM loans_raw
)"""

QUARANTINE_ROWS_SQL = (
    with_ctes(*GATE_CTES, _RAW_ROWS)
    + """
SELECT r.source_file, r.line_no, r.dataset, g.reason,
  coalesce((SELECT list(e.field || ': ' || e.message ORDER BY e.pos) FROM errors e
            WHERE e.source_file = r.source_file AND e.line_no = r.line_no AND e.dataset = r.dataset),
           []::VARCHAR[]) AS errors
FROM raw_rows r JOIN gate g ON g.path = r.source_file AND g.dataset = r.dataset
WHERE g.reason IN ('header', 'invalid rows')
"""
)

DROP_COMPLETENESS_SQL = (
    with_ctes(*GATE_CTES)
    + """
SELECT folder, any_value(feed) AS feed, any_value(ingest_date) AS ingest_date, any_value(ingest_hour) AS ingest_hour,
  list_sort(list(DISTINCT dataset)) AS arrived,
  list_sort(coalesce(list(DISTINCT dataset) FILTER (WHERE reason IS NULL), []::VARCHAR[])) AS passed,
  list_sort(list_filter(['customer_profiles', 'support_tickets', 'credit_cards_billing', 'transactions', 'loans'],
                        lambda x: NOT list_contains(list(DISTINCT dataset), x))) AS missing,
  count(DISTINCT dataset) FILTER (WHERE reason IS NULL) = 5 AS complete
FROM gate GROUP BY folder
"""
)
