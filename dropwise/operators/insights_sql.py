"""DuckDB SQL stating what the customer and revenue analytics return."""

from __future__ import annotations

from dropwise.operators.enrich_sql import CHURN_CTES, ENRICH_CTES
from dropwise.sources.landing_sql import with_ctes

LATEST_CTE = """
latest AS (
  SELECT customer_id, name, gender, age, city, account_open_date, product_type, customer_tier, customer_segment,
         source_file, line_no
  FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY ingest_date DESC NULLS LAST, ingest_hour DESC NULLS LAST, source_file DESC, line_no DESC) AS rn
    FROM enr_profiles WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
)"""

LATEST_PROFILES_SQL = with_ctes(*ENRICH_CTES, LATEST_CTE) + "SELECT * FROM latest"

ARPU_BY_GROUP_SQL = (
    with_ctes(*ENRICH_CTES, LATEST_CTE)
    + """
, rev AS (
  SELECT customer_id, sum(v) AS revenue FROM (
    SELECT customer_id, sum(fine) AS v FROM enr_bills GROUP BY customer_id
    UNION ALL SELECT sender, sum(cost) FROM enr_transfers GROUP BY sender
    UNION ALL SELECT customer_id, sum(total_cost) FROM enr_loans GROUP BY customer_id
  ) GROUP BY customer_id
),
pc AS (
  SELECT l.customer_id, l.customer_tier, l.city, coalesce(r.revenue, 0.0) AS revenue
  FROM latest l LEFT JOIN rev r ON r.customer_id = l.customer_id
)
SELECT 'tier' AS "grouping", customer_tier AS group_value, count(*) AS customers, sum(revenue) AS revenue,
       sum(revenue) / count(*) AS arpu FROM pc GROUP BY customer_tier
UNION ALL SELECT 'city', city, count(*), sum(revenue), sum(revenue) / count(*) FROM pc GROUP BY city
UNION ALL SELECT 'all', NULL, count(*), sum(revenue), sum(revenue) / count(*) FROM pc
"""
)

REVENUE_BY_MONTH_SQL = (
    with_ctes(*ENRICH_CTES)
    + """
SELECT month, source, sum(v) AS revenue, count(*) AS rows FROM (
  SELECT CAST(date_trunc('month', due_date) AS DATE) AS month, 'fines' AS source, fine AS v FROM enr_bills
  UNION ALL SELECT CAST(date_trunc('month', transaction_date) AS DATE), 'transfer_fees', cost FROM enr_transfers
  UNION ALL SELECT CAST(date_trunc('month', utilization_date) AS DATE), 'loan_charges', total_cost FROM enr_loans
) GROUP BY month, source
"""
)

TRANSFER_TREND_SQL = (
    with_ctes(*ENRICH_CTES)
    + """
, monthly AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(DISTINCT sender) AS active_senders,
         count(*) AS transfers, sum(transaction_amount) AS volume
  FROM acc_transfers GROUP BY 1
)
SELECT m.month, m.active_senders, m.transfers, m.volume,
       CASE WHEN p.month IS NOT NULL THEN m.active_senders - p.active_senders END AS senders_change,
       CASE WHEN p.month IS NOT NULL THEN m.volume - p.volume END AS volume_change
FROM monthly m LEFT JOIN monthly p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""
)

DEBT_BY_CUSTOMER_SQL = (
    with_ctes(*ENRICH_CTES)
    + """
SELECT customer_id, count(*) AS bills, count(*) FILTER (WHERE NOT fully_paid) AS unpaid_bills,
       sum(debt) AS total_debt, sum(fine) AS total_fine, max(late_days) AS max_late_days
FROM enr_bills GROUP BY customer_id
"""
)

COMPLAINTS_BY_CATEGORY_SQL = (
    with_ctes(*ENRICH_CTES)
    + """
SELECT CAST(date_trunc('month', complaint_date) AS DATE) AS month, complaint_category, count(*) AS tickets,
       count(DISTINCT customer_id) AS customers, avg(severity) AS avg_severity
FROM acc_tickets GROUP BY 1, 2
"""
)

LOAN_EXPOSURE_BY_TYPE_SQL = (
    with_ctes(*ENRICH_CTES)
    + """
SELECT loan_type, CAST(date_trunc('month', utilization_date) AS DATE) AS month, count(*) AS loans,
       sum(amount_utilized) AS amount_utilized, sum(total_cost) AS total_cost
FROM enr_loans GROUP BY 1, 2
"""
)

CUSTOMER_360_SQL = (
    with_ctes(*CHURN_CTES, LATEST_CTE)
    + """
, t AS (SELECT customer_id, count(*) AS tickets FROM acc_tickets GROUP BY customer_id),
b AS (SELECT customer_id, count(*) AS bills, sum(debt) AS total_debt, sum(fine) AS total_fines
      FROM enr_bills GROUP BY customer_id),
s AS (SELECT sender AS customer_id, count(*) AS transfers_sent, sum(transaction_amount) AS amount_sent
      FROM acc_transfers GROUP BY sender),
ln AS (SELECT customer_id, count(*) AS loans, sum(amount_utilized) AS loan_amount FROM acc_loans GROUP BY customer_id)
SELECT l.customer_id, l.city, l.customer_tier, l.customer_segment,
       coalesce(t.tickets, 0) AS tickets, coalesce(b.bills, 0) AS bills,
       coalesce(b.total_debt, 0.0) AS total_debt, coalesce(b.total_fines, 0.0) AS total_fines,
       coalesce(s.transfers_sent, 0) AS transfers_sent, coalesce(s.amount_sent, 0) AS amount_sent,
       coalesce(ln.loans, 0) AS loans, coalesce(ln.loan_amount, 0) AS loan_amount,
       lt.last_transfer_date,
       CASE WHEN lt.last_transfer_date IS NULL OR DATE '2025-05-19' - lt.last_transfer_date > 90 THEN 1 ELSE 0 END
         AS churned
FROM latest l
LEFT JOIN t ON t.customer_id = l.customer_id
LEFT JOIN b ON b.customer_id = l.customer_id
LEFT JOIN s ON s.customer_id = l.customer_id
LEFT JOIN ln ON ln.customer_id = l.customer_id
LEFT JOIN last_transfer lt ON lt.customer_id = l.customer_id
"""
)
