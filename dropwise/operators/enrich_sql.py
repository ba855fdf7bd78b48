"""DuckDB SQL stating what the enrichment, statistics and churn jobs return."""

from __future__ import annotations

from dropwise.operators.validation_sql import GATE_CTES
from dropwise.sources.landing_sql import sql_date, sql_float, sql_int, with_ctes

ACCEPTED_CTE = f"""
acc_profiles AS (
  SELECT r.source_file, r.line_no, r.customer_id, r.name, r.gender, {sql_int('r.age')} AS age, r.city,
         {sql_date('r.account_open_date')} AS account_open_date, r.product_type, r.customer_tier,
         p.feed, p.ingest_date, p.ingest_hour
  FROM profiles_raw r JOIN passing p ON p.path = r.source_file AND p.dataset = 'customer_profiles'
),
acc_tickets AS (
  SELECT r.source_file, r.line_no, r.ticket_id, r.customer_id, r.complaint_category,
         {sql_date('r.complaint_date')} AS complaint_date, {sql_int('r.severity')} AS severity,
         p.feed, p.ingest_date, p.ingest_hour
  FROM tickets_raw r JOIN passing p ON p.path = r.source_file AND p.dataset = 'support_tickets'
),
acc_bills AS (
  SELECT r.source_file, r.line_no, r.bill_id, r.customer_id, r.month, {sql_float('r.amount_due')} AS amount_due,
         {sql_float('r.amount_paid')} AS amount_paid, {sql_date('r.payment_date')} AS payment_date,
         p.feed, p.ingest_date, p.ingest_hour
  FROM bills_raw r JOIN passing p ON p.path = r.source_file AND p.dataset = 'credit_cards_billing'
),
acc_transfers AS (
  SELECT r.source_file, r.line_no, r.sender, r.receiver, {sql_int('r.transaction_amount')} AS transaction_amount,
         {sql_date('r.transaction_date')} AS transaction_date, p.feed, p.ingest_date, p.ingest_hour
  FROM transfers_raw r JOIN passing p ON p.path = r.source_file AND p.dataset = 'transactions'
),
acc_loans AS (
  SELECT r.source_file, r.line_no, r.customer_id, r.loan_type, {sql_int('r.amount_utilized')} AS amount_utilized,
         {sql_date('r.utilization_date')} AS utilization_date, r.loan_reason, p.feed, p.ingest_date, p.ingest_hour
  FROM loans_raw r JOIN passing p ON p.path = r.source_file AND p.dataset = 'loans'
),
enr_profiles AS (
  SELECT *, CASE WHEN tenure > 5 THEN 'Loyal' WHEN tenure < 1 THEN 'Newcomer' ELSE 'Normal' END AS customer_segment
  FROM (SELECT *, CAST(floor((ingest_date - account_open_date) / 365.25) AS INTEGER) AS tenure FROM acc_profiles)
),
enr_tickets AS (SELECT *, CAST(ingest_date - complaint_date AS INTEGER) AS age FROM acc_tickets),
enr_bills AS (
  SELECT *, amount_due + fine AS total_amount FROM (
    SELECT *, CASE WHEN late_days < 0 THEN 0.0 ELSE late_days * CAST(5.15 AS DOUBLE) END AS fine FROM (
      SELECT *, amount_due <= amount_paid AS fully_paid,
             CASE WHEN amount_due <= amount_paid THEN 0.0 ELSE amount_due - amount_paid END AS debt,
             CAST(try_strptime(month || '-1', '%Y-%m-%d') AS DATE) AS due_date,
             CAST(payment_date - CAST(try_strptime(month || '-1', '%Y-%m-%d') AS DATE) AS INTEGER) AS late_days
      FROM acc_bills))
),
enr_transfers AS (
  SELECT *, transaction_amount + cost AS total_amount
  FROM (SELECT *, CAST(0.5 AS DOUBLE) + CAST(0.001 AS DOUBLE) * transaction_amount AS cost FROM acc_transfers)
),
enr_loans AS (
  SELECT *, CAST(ingest_date - utilization_date AS INTEGER) AS age,
         amount_utilized * CAST(0.2 AS DOUBLE) + CAST(1000 AS DOUBLE) AS total_cost
  FROM acc_loans
)"""

ENRICH_CTES = (*GATE_CTES, ACCEPTED_CTE)


def _over_enriched(body: str) -> str:
    return with_ctes(*ENRICH_CTES) + body


ENRICH_PROFILES_SQL = _over_enriched("SELECT source_file, line_no, customer_id, tenure, customer_segment FROM enr_profiles")
ENRICH_TICKETS_SQL = _over_enriched("SELECT source_file, line_no, ticket_id, customer_id, age FROM enr_tickets")
ENRICH_BILLS_SQL = _over_enriched(
    "SELECT source_file, line_no, bill_id, customer_id, fully_paid, debt, due_date, payment_date, late_days, fine, "
    "total_amount FROM enr_bills"
)
ENRICH_TRANSFERS_SQL = _over_enriched(
    "SELECT source_file, line_no, sender, receiver, cost, total_amount FROM enr_transfers"
)
ENRICH_LOANS_SQL = _over_enriched("SELECT source_file, line_no, customer_id, age, total_cost FROM enr_loans")

PROFILE_STATS_SQL = _over_enriched(
    """
SELECT feed, ingest_date, ingest_hour, count(*) AS rows, min(tenure) AS min_tenure, max(tenure) AS max_tenure,
  count(*) FILTER (WHERE customer_segment = 'Loyal') AS loyal,
  count(*) FILTER (WHERE customer_segment = 'Normal') AS normal,
  count(*) FILTER (WHERE customer_segment = 'Newcomer') AS newcomer
FROM enr_profiles GROUP BY feed, ingest_date, ingest_hour"""
)
TICKET_STATS_SQL = _over_enriched(
    "SELECT feed, ingest_date, ingest_hour, count(*) AS rows, min(age) AS min_age, max(age) AS max_age "
    "FROM enr_tickets GROUP BY feed, ingest_date, ingest_hour"
)
BILLING_STATS_SQL = _over_enriched(
    "SELECT feed, ingest_date, ingest_hour, count(*) AS rows, "
    "100.0 * avg(CASE WHEN fully_paid THEN 1.0 ELSE 0.0 END) AS pct_fully_paid, "
    "sum(debt) AS total_debt, sum(fine) AS total_fine FROM enr_bills GROUP BY feed, ingest_date, ingest_hour"
)
TRANSFER_STATS_SQL = _over_enriched(
    "SELECT feed, ingest_date, ingest_hour, count(*) AS rows, sum(cost) AS total_cost, "
    "sum(total_amount) AS total_amount FROM enr_transfers GROUP BY feed, ingest_date, ingest_hour"
)
LOAN_STATS_SQL = _over_enriched(
    "SELECT feed, ingest_date, ingest_hour, count(*) AS rows, min(age) AS min_age, max(age) AS max_age, "
    "sum(total_cost) AS total_cost FROM enr_loans GROUP BY feed, ingest_date, ingest_hour"
)

# --- churn ---------------------------------------------------------------------

CHURN_CTE = """
last_transfer AS (
  SELECT sender AS customer_id, max(transaction_date) AS last_transfer_date FROM acc_transfers GROUP BY sender
),
activity AS (
  SELECT p.*, l.last_transfer_date FROM acc_profiles p LEFT JOIN last_transfer l ON l.customer_id = p.customer_id
),
flags AS (
  SELECT *, CASE WHEN days_inactive > 90 OR days_inactive IS NULL THEN 1 ELSE 0 END AS churned
  FROM (SELECT *, CAST(DATE '2025-05-19' - last_transfer_date AS INTEGER) AS days_inactive FROM activity)
),
by_city AS (
  SELECT city, sum(churned) AS churned_customers, count(*) AS total_customers,
         sum(churned) / count(*) AS churn_rate
  FROM flags WHERE city IS NOT NULL GROUP BY city
)"""

CHURN_CTES = (*ENRICH_CTES, CHURN_CTE)


def _over_churn(body: str) -> str:
    return with_ctes(*CHURN_CTES) + body


LAST_TRANSFER_SQL = _over_churn("SELECT customer_id, last_transfer_date FROM last_transfer")
CUSTOMER_ACTIVITY_SQL = _over_churn("SELECT source_file, line_no, customer_id, city, last_transfer_date FROM activity")
CHURN_FLAGS_SQL = _over_churn("SELECT source_file, line_no, customer_id, city, days_inactive, churned FROM flags")
CHURNED_TOTAL_SQL = _over_churn(
    "SELECT coalesce(sum(churned), 0) AS churned, count(*) AS customers, "
    "CASE WHEN count(*) > 0 THEN sum(churned) / count(*) END AS churn_rate FROM flags"
)
CHURN_BY_CITY_SQL = _over_churn("SELECT * FROM by_city")
TOP_CHURN_CITIES_SQL = _over_churn(
    "SELECT CAST(row_number() OVER (ORDER BY churn_rate DESC, city ASC) AS INTEGER) AS rank, city, "
    "churned_customers, total_customers, churn_rate FROM by_city ORDER BY churn_rate DESC, city ASC LIMIT 10"
)
CHURN_BY_AGE_BAND_SQL = _over_churn(
    """
SELECT age_band, sum(churned) AS churned_customers, count(*) AS total_customers, sum(churned) / count(*) AS churn_rate
FROM (SELECT *, CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
                     WHEN age BETWEEN 40 AND 49 THEN '40-49' WHEN age BETWEEN 50 AND 59 THEN '50-59'
                     WHEN age >= 60 THEN '60+' END AS age_band FROM flags)
WHERE age_band IS NOT NULL GROUP BY age_band"""
)
CHURN_BY_SEGMENT_SQL = _over_churn(
    """
, seg AS (
  SELECT e.customer_segment, f.churned FROM flags f
  JOIN enr_profiles e ON e.source_file = f.source_file AND e.line_no = f.line_no
)
SELECT customer_segment, sum(churned) AS churned_customers, count(*) AS total_customers,
       sum(churned) / count(*) AS churn_rate,
       (sum(churned) / count(*)) / nullif((SELECT sum(churned) / count(*) FROM flags), 0) AS rate_vs_overall
FROM seg GROUP BY customer_segment"""
)
LATE_PAYMENT_CHURN_SQL = _over_churn(
    """
, late AS (
  SELECT customer_id, count(*) FILTER (WHERE late_days > 0) AS late_bills FROM enr_bills GROUP BY customer_id
),
rows AS (
  SELECT f.churned, coalesce(l.late_bills, 0) AS late_bills,
         CASE WHEN coalesce(l.late_bills, 0) >= 5 THEN 'five_or_more' ELSE 'fewer_than_five' END AS late_group
  FROM flags f LEFT JOIN late l ON l.customer_id = f.customer_id
)
SELECT late_group, count(*) AS customers, sum(churned) AS churned, sum(churned) / count(*) AS churn_rate,
       (SELECT CASE WHEN var_pop(late_bills) > 0 AND var_pop(churned) > 0 THEN corr(late_bills, churned) END
        FROM rows) AS correlation
FROM rows GROUP BY late_group"""
)

CHURN_CITY_REPORT_SQL = f"""
WITH day_profiles AS (
  SELECT customer_id, city FROM profiles_raw
  WHERE (CASE WHEN regexp_matches(string_split(source_file, '/')[-3], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN CAST(try_strptime(string_split(source_file, '/')[-3], '%Y-%m-%d') AS DATE) END) = DATE '2025-05-18'
),
day_transfers AS (
  SELECT sender, {sql_date('transaction_date')} AS d FROM transfers_raw
  WHERE (CASE WHEN regexp_matches(string_split(source_file, '/')[-3], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN CAST(try_strptime(string_split(source_file, '/')[-3], '%Y-%m-%d') AS DATE) END) = DATE '2025-05-18'
),
last_sent AS (SELECT sender, max(d) AS last_date FROM day_transfers WHERE d IS NOT NULL GROUP BY sender),
flags AS (
  SELECT p.city, CASE WHEN l.last_date IS NULL OR DATE '2025-05-18' - l.last_date > 90 THEN 1 ELSE 0 END AS churned
  FROM day_profiles p LEFT JOIN last_sent l ON l.sender = p.customer_id
)
SELECT city, sum(churned) AS churned_customers, count(*) AS total_customers, sum(churned) / count(*) AS churn_rate
FROM flags WHERE city IS NOT NULL GROUP BY city ORDER BY churn_rate DESC, city ASC LIMIT 10"""

CHURN_BY_TIER_SQL = _over_churn(
    "SELECT customer_tier, sum(churned) AS churned_customers, count(*) AS total_customers, "
    "sum(churned) / count(*) AS churn_rate FROM flags GROUP BY customer_tier"
)

COMPLAINT_CHURN_SQL = _over_churn(
    """
, t AS (SELECT customer_id, count(*) AS tickets FROM acc_tickets GROUP BY customer_id),
rows AS (
  SELECT f.churned, coalesce(t.tickets, 0) AS tickets,
         CASE WHEN coalesce(t.tickets, 0) >= 1 THEN 'with_complaints' ELSE 'without_complaints' END AS complaint_group
  FROM flags f LEFT JOIN t ON t.customer_id = f.customer_id
)
SELECT complaint_group, count(*) AS customers, sum(churned) AS churned, sum(churned) / count(*) AS churn_rate,
       (SELECT CASE WHEN var_pop(tickets) > 0 AND var_pop(churned) > 0 THEN corr(tickets, churned) END
        FROM rows) AS correlation
FROM rows GROUP BY complaint_group"""
)
