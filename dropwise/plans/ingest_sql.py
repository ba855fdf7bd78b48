"""DuckDB SQL stating what the ledger, run and day-scan jobs return.

A run's per-file rows are the gate's verdicts on the files the run takes,
so each statement reuses the gate's SQL and only picks the files.
"""

from __future__ import annotations

from dropwise.operators.validation_sql import GATE_CTES
from dropwise.sources.landing_sql import DATASET_FILES_CTE, RAW_COUNTS_CTE, with_ctes

LEDGER_STATE_CTE = """
ledger_state AS (
  SELECT folder, dataset, valid, saved, records, last_recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY folder, dataset ORDER BY recorded_at DESC,
             CASE WHEN saved THEN 3 WHEN valid = false THEN 2 WHEN valid = true THEN 1 ELSE 0 END DESC) AS rn,
           count(*) OVER (PARTITION BY folder, dataset) AS records,
           max(recorded_at) OVER (PARTITION BY folder, dataset) AS last_recorded_at
    FROM folder_status
  ) WHERE rn = 1
)"""

PENDING_CTE = """
pending AS (
  SELECT f.path, f.dataset, f.folder,
    CASE WHEN s.saved OR s.valid = false THEN 'skip' WHEN s.valid = true THEN 'resume' ELSE 'new' END AS action
  FROM dataset_files f LEFT JOIN ledger_state s ON s.folder = f.folder AND s.dataset = f.dataset
)"""

INGEST_LEDGER_STATE_SQL = with_ctes(LEDGER_STATE_CTE) + "SELECT * FROM ledger_state"

PENDING_FILES_SQL = with_ctes(DATASET_FILES_CTE, LEDGER_STATE_CTE, PENDING_CTE) + (
    "SELECT path, dataset, folder, action FROM pending"
)

_OUTCOME = """
SELECT g.path, g.dataset, g.feed, g.ingest_date, g.ingest_hour,
  CASE WHEN g.reason IS NULL THEN 'written' ELSE 'rejected' END AS outcome, g.reason,
  g.rows AS rows_read, g.invalid_rows AS rows_invalid,
  CASE WHEN g.reason IS NULL THEN g.rows ELSE 0 END AS rows_written
FROM gate g"""

INGEST_BACKFILL_SQL = (
    with_ctes(*GATE_CTES, LEDGER_STATE_CTE, PENDING_CTE)
    + _OUTCOME
    + " JOIN pending p ON p.path = g.path WHERE p.action IN ('new', 'resume')"
)

RUN_SUMMARY_SQL = (
    with_ctes(*GATE_CTES, LEDGER_STATE_CTE, PENDING_CTE)
    + ", outcomes AS ("
    + _OUTCOME
    + " JOIN pending p ON p.path = g.path WHERE p.action IN ('new', 'resume'))"
    + """
SELECT dataset, feed, ingest_date, ingest_hour, count(*) AS files,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected, sum(rows_read) AS rows_read,
       sum(rows_invalid) AS rows_invalid, sum(rows_written) AS rows_written
FROM outcomes GROUP BY dataset, feed, ingest_date, ingest_hour
"""
)

REPROCESS_DROP_SQL = (
    with_ctes(*GATE_CTES) + _OUTCOME + " WHERE g.folder = (SELECT min(folder) FROM dataset_files)"
)

PUBLISH_PARTITIONS_SQL = (
    with_ctes(*GATE_CTES)
    + """
SELECT dataset, feed, ingest_date, ingest_hour, count(*) AS files, sum(rows) AS rows
FROM gate WHERE reason IS NULL GROUP BY dataset, feed, ingest_date, ingest_hour HAVING sum(rows) > 0
"""
)

DAY_DROP_ROWS_SQL = (
    with_ctes(DATASET_FILES_CTE, RAW_COUNTS_CTE)
    + """
SELECT f.dataset, f.feed, f.ingest_hour, count(*) AS files, sum(c.rows) AS rows
FROM dataset_files f JOIN raw_counts c ON c.source_file = f.path AND c.dataset = f.dataset
WHERE f.dataset IN ('customer_profiles', 'transactions') AND f.ingest_date = DATE '2025-05-18'
  AND f.extension IN ('csv', 'txt', 'json') AND f.head_text IS NOT NULL AND f.size_bytes <> 0 AND c.rows > 0
GROUP BY f.dataset, f.feed, f.ingest_hour
"""
)
