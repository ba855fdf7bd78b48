"""DuckDB SQL stating what the jobs over customers' histories return."""

from __future__ import annotations

from dropwise.operators.enrich_sql import CHURN_CTES, ENRICH_CTES
from dropwise.operators.insights_sql import LATEST_CTE
from dropwise.sources.landing_sql import with_ctes

CHURN_SPELLS_SQL = (
    with_ctes(*ENRICH_CTES)
    + """
, sent AS (SELECT DISTINCT sender, transaction_date AS d FROM acc_transfers),
gaps AS (
  SELECT s.sender, s.d, (SELECT min(n.d) FROM sent n WHERE n.sender = s.sender AND n.d > s.d) AS back FROM sent s
)
SELECT sender AS customer_id, d AS last_transfer_date, CAST(d + INTERVAL 91 DAY AS DATE) AS churned_on,
       back AS returned_on, CAST(coalesce(back, DATE '2025-05-19') - d AS INT) AS days_inactive
FROM gaps WHERE coalesce(back, DATE '2025-05-19') - d > 90
"""
)

COHORT_RETENTION_SQL = (
    with_ctes(*CHURN_CTES, LATEST_CTE)
    + """
, c AS (SELECT customer_id, CAST(date_trunc('month', account_open_date) AS DATE) AS cohort FROM latest),
sizes AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort)
SELECT c.cohort, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
       CAST(datediff('month', c.cohort, date_trunc('month', t.transaction_date)) AS INT) AS months_since,
       any_value(s.customers) AS customers, count(DISTINCT c.customer_id) AS active,
       count(DISTINCT c.customer_id) / any_value(s.customers) AS retention
FROM c JOIN acc_transfers t ON t.sender = c.customer_id JOIN sizes s ON s.cohort = c.cohort
WHERE t.transaction_date >= c.cohort
GROUP BY 1, 2, 3
"""
)

CHURN_TRAINING_TABLE_SQL = (
    with_ctes(*ENRICH_CTES, LATEST_CTE)
    + """
, cutoffs AS (SELECT CAST(range AS DATE) AS cutoff FROM range(DATE '2024-06-01', DATE '2025-03-01', INTERVAL 1 MONTH)),
sent AS (
  SELECT c.cutoff, t.sender AS customer_id, max(t.transaction_date) AS last, count(*) AS transfers,
         CAST(sum(t.transaction_amount) AS BIGINT) AS amount_sent
  FROM acc_transfers t JOIN cutoffs c ON t.transaction_date < c.cutoff AND t.transaction_date >= c.cutoff - 90
  GROUP BY ALL
),
later AS (
  SELECT DISTINCT c.cutoff, t.sender AS customer_id
  FROM acc_transfers t JOIN cutoffs c ON t.transaction_date BETWEEN c.cutoff AND c.cutoff + 90
),
counts AS (
  SELECT c.cutoff, f.customer_id, count(*) FILTER (f.kind = 't') AS tickets, count(*) FILTER (f.kind = 'b') AS late_bills,
         count(*) FILTER (f.kind = 'l') AS loans
  FROM (SELECT 't' AS kind, customer_id, complaint_date AS day FROM acc_tickets
        UNION ALL SELECT 'b', customer_id, payment_date FROM enr_bills WHERE late_days > 0
        UNION ALL SELECT 'l', customer_id, utilization_date FROM acc_loans) f
  JOIN cutoffs c ON f.day < c.cutoff GROUP BY ALL
)
SELECT s.cutoff, s.customer_id, CAST(s.cutoff - s.last AS INTEGER) AS days_inactive, s.transfers, s.amount_sent,
       coalesce(n.tickets, 0) AS tickets, coalesce(n.late_bills, 0) AS late_bills, coalesce(n.loans, 0) AS loans,
       CAST(floor((s.cutoff - p.account_open_date) / 365.25) AS INTEGER) AS tenure, p.city, p.customer_tier,
       CASE WHEN l.customer_id IS NULL THEN 1 ELSE 0 END AS churned
FROM sent s LEFT JOIN later l USING (cutoff, customer_id) LEFT JOIN counts n USING (cutoff, customer_id)
LEFT JOIN latest p USING (customer_id)
"""
)
