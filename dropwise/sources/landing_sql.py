"""DuckDB SQL stating what the file-listing jobs return.

Each ``*_SQL`` constant is a complete query over the tables registered as
views under their own names; the tests compare the Spark jobs with them.
The ``*_CTE`` fragments are shared building blocks, and the ``sql_*``
helpers spell the strict value-parsing rules as SQL expressions.
"""

from __future__ import annotations

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

DATASET_NAMES_SQL = "('customer_profiles', 'support_tickets', 'credit_cards_billing', 'transactions', 'loans')"


def sql_int(c: str) -> str:
    """Signed ASCII integer fitting 64 bits, else NULL."""
    return f"(CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS BIGINT) END)"


def sql_float(c: str) -> str:
    """Decimal number, NaN or Infinity, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"OR regexp_matches({c}, '^(?i)[+-]?(nan|infinity)$') THEN TRY_CAST({c} AS DOUBLE) END)"
    )


def sql_date(c: str) -> str:
    """Real calendar date written year-month-day (1-2 digit month and day)."""
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') AND NOT starts_with({c}, '0000') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def sql_month(c: str) -> str:
    """First day of a year-month with month 1..12, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}$') AND NOT starts_with({c}, '0000') "
        f"THEN CAST(try_strptime({c} || '-1', '%Y-%m-%d') AS DATE) END)"
    )


def sql_drop(path: str) -> str:
    """feed, ingest_date and ingest_hour parsed from a file path."""
    d = f"string_split({path}, '/')[-3]"
    h = f"string_split({path}, '/')[-2]"
    return (
        f"string_split({path}, '/')[-4] AS feed, "
        f"(CASE WHEN regexp_matches({d}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND NOT starts_with({d}, '0000') "
        f"THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) END) AS ingest_date, "
        f"(CASE WHEN regexp_matches({h}, '^[0-9]{{1,2}}$') AND CAST({h} AS INTEGER) BETWEEN 0 AND 23 "
        f"THEN CAST({h} AS INTEGER) END) AS ingest_hour"
    )


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


DATASET_FILES_CTE = f"""
named_files AS (
  SELECT *, regexp_extract(path, '([^/]*)$', 1) AS fname FROM landing_files
),
split_files AS (
  SELECT *,
    translate(CASE WHEN strpos(fname, '.') > 0 THEN regexp_extract(fname, '^(.*)\\.[^.]*$', 1) ELSE fname END,
              '{UPPER}', '{LOWER}') AS stem,
    translate(CASE WHEN strpos(fname, '.') > 0 THEN regexp_extract(fname, '\\.([^.]*)$', 1) ELSE '' END,
              '{UPPER}', '{LOWER}') AS extension
  FROM named_files
),
dataset_files AS (
  SELECT path, size_bytes, modified_at, head_text, stem AS dataset, extension,
         CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
         {sql_drop('path')}
  FROM split_files WHERE stem IN {DATASET_NAMES_SQL}
)"""

HEADER_CTE = """
heads AS (
  SELECT *, regexp_replace(regexp_extract(head_text, '^([^\\n]*)', 1), '\\r$', '') AS line
  FROM dataset_files
),
head_counts AS (
  SELECT *,
    length(line) - length(replace(line, ',', '')) AS n_comma,
    length(line) - length(replace(line, '|', '')) AS n_pipe,
    length(line) - length(replace(line, chr(9), '')) AS n_tab,
    length(line) - length(replace(line, ';', '')) AS n_semi
  FROM heads
),
delimited AS (
  SELECT *,
    CASE WHEN n_comma >= greatest(n_comma, n_pipe, n_tab, n_semi) THEN ','
         WHEN n_pipe >= greatest(n_comma, n_pipe, n_tab, n_semi) THEN '|'
         WHEN n_tab >= greatest(n_comma, n_pipe, n_tab, n_semi) THEN chr(9)
         ELSE ';' END AS delimiter
  FROM head_counts
),
found AS (
  SELECT *,
    CASE WHEN extension = 'json' THEN regexp_extract_all(head_text, '"([^"]*)":', 1)
         ELSE string_split(line, delimiter) END AS found_names,
    CASE dataset
      WHEN 'customer_profiles' THEN ['customer_id', 'name', 'gender', 'age', 'city', 'account_open_date',
                                     'product_type', 'customer_tier']
      WHEN 'support_tickets' THEN ['ticket_id', 'customer_id', 'complaint_category', 'complaint_date', 'severity']
      WHEN 'credit_cards_billing' THEN ['bill_id', 'customer_id', 'month', 'amount_due', 'amount_paid',
                                        'payment_date']
      WHEN 'transactions' THEN ['sender', 'receiver', 'transaction_amount', 'transaction_date']
      WHEN 'loans' THEN ['customer_id', 'loan_type', 'amount_utilized', 'utilization_date', 'loan_reason']
    END AS expected
  FROM delimited
  WHERE extension IN ('csv', 'txt', 'json') AND length(head_text) > 0
),
header_check AS (
  SELECT path, dataset,
    list_sort(list_distinct(list_filter(expected, lambda x: NOT list_contains(found_names, x)))) AS missing,
    list_sort(list_distinct(list_filter(found_names, lambda x: NOT list_contains(expected, x)))) AS extra
  FROM found
)"""

RAW_COUNTS_CTE = """
raw_counts AS (
  SELECT 'customer_profiles' AS dataset, source_file, count(*) AS rows FROM profiles_raw GROUP BY source_file
  UNION ALL SELECT 'support_tickets', source_file, count(*) FROM tickets_raw GROUP BY source_file
  UNION ALL SELECT 'credit_cards_billing', source_file, count(*) FROM bills_raw GROUP BY source_file
  UNION ALL SELECT 'transactions', source_file, count(*) FROM transfers_raw GROUP BY source_file
  UNION ALL SELECT 'loans', source_file, count(*) FROM loans_raw GROUP BY source_file
)"""

DATASET_FILES_SQL = with_ctes(DATASET_FILES_CTE) + "SELECT path, dataset, extension FROM dataset_files"

FILE_DROP_SQL = (
    with_ctes(DATASET_FILES_CTE) + "SELECT path, dataset, folder, feed, ingest_date, ingest_hour FROM dataset_files"
)

FILE_DELIMITER_SQL = (
    with_ctes(DATASET_FILES_CTE, HEADER_CTE)
    + "SELECT path, delimiter FROM delimited WHERE extension IN ('csv', 'txt') AND head_text IS NOT NULL"
)

HEADER_CHECK_SQL = (
    with_ctes(DATASET_FILES_CTE, HEADER_CTE)
    + "SELECT path, dataset, len(missing) = 0 AND len(extra) = 0 AS ok, missing, extra FROM header_check"
)

FILE_READ_STATUS_SQL = (
    with_ctes(DATASET_FILES_CTE, RAW_COUNTS_CTE)
    + """
SELECT f.path, f.dataset,
  CASE WHEN f.extension NOT IN ('csv', 'txt', 'json') THEN 'unsupported'
       WHEN f.head_text IS NULL THEN 'unreadable'
       WHEN f.size_bytes = 0 THEN 'empty'
       WHEN coalesce(c.rows, 0) = 0 THEN 'no_rows'
       ELSE 'ok' END AS status,
  coalesce(c.rows, 0) AS rows
FROM dataset_files f LEFT JOIN raw_counts c ON c.source_file = f.path AND c.dataset = f.dataset
"""
)

SETTLED_FILES_SQL = (
    with_ctes(DATASET_FILES_CTE)
    + "SELECT path, modified_at FROM dataset_files "
    + "WHERE modified_at <= TIMESTAMPTZ '2025-05-19 00:00:00+00' - INTERVAL 1 SECOND"
)

LATE_FILES_SQL = (
    with_ctes(DATASET_FILES_CTE)
    + """
SELECT path, dataset, drop_start, modified_at,
       (epoch_us(modified_at) - epoch_us(drop_start)) / 3600000000.0 AS delay_hours
FROM (
  SELECT *, make_timestamptz(year(ingest_date), month(ingest_date), day(ingest_date), ingest_hour, 0, 0, 'UTC')
         AS drop_start
  FROM dataset_files WHERE ingest_date IS NOT NULL AND ingest_hour IS NOT NULL
) WHERE modified_at > drop_start + INTERVAL 24 HOUR
"""
)

DUPLICATE_DROP_FILES_SQL = (
    with_ctes(DATASET_FILES_CTE)
    + """
SELECT folder, dataset, count(*) AS files, list_sort(list(path)) AS paths
FROM dataset_files GROUP BY folder, dataset HAVING count(*) >= 2
"""
)
