-- Cohort MRR retention by a plain month-end MRR series per customer.
WITH c AS (
    SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM customers
    WHERE signup_date IS NOT NULL AND date_trunc('month', signup_date) <= DATE '2024-02-01'),
g AS (
    SELECT c.customer_id, c.cohort_month, CAST(m AS DATE) AS month
    FROM c, generate_series(c.cohort_month, DATE '2024-02-01', INTERVAL 1 MONTH) AS t(m)),
v AS (
    SELECT g.customer_id, g.cohort_month, g.month, coalesce(sum(s.mrr), 0) AS mrr
    FROM g LEFT JOIN subscriptions s
      ON s.customer_id = g.customer_id AND s.start_date <= last_day(g.month)
     AND (s.end_date IS NULL OR s.end_date > last_day(g.month))
     AND date_trunc('month', s.start_date) <= DATE '2024-02-01'
    GROUP BY g.customer_id, g.cohort_month, g.month),
b AS (SELECT customer_id, mrr AS base FROM v WHERE month = cohort_month),
k AS (
    SELECT v.cohort_month, CAST(date_diff('month', v.cohort_month, v.month) AS INTEGER) AS months_since,
           count(*) AS cohort_customers, sum(b.base) AS starting, sum(v.mrr) AS mrr, sum(least(v.mrr, b.base)) AS kept
    FROM v JOIN b USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_customers, CAST(starting AS DECIMAL(22,2)) AS starting_mrr,
       CAST(mrr AS DECIMAL(22,2)) AS mrr,
       CASE WHEN starting <> 0 THEN CAST(mrr * 100 / starting AS DOUBLE) END AS net_retention_pct,
       CASE WHEN starting <> 0 THEN CAST(kept * 100 / starting AS DOUBLE) END AS gross_retention_pct
FROM k
