-- Share of each signup-month cohort still a customer at each later month end, by a plain join.
WITH c AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, churn_date FROM customers),
k AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
g AS (
    SELECT k.cohort_month, k.cohort_size, CAST(m AS DATE) AS m
    FROM k, generate_series(k.cohort_month, DATE '2024-02-01', INTERVAL 1 MONTH) AS s(m)
    WHERE k.cohort_month <= DATE '2024-02-01')
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.m) AS INTEGER) AS months_since, g.cohort_size,
       count(CASE WHEN c.churn_date IS NULL OR c.churn_date > last_day(g.m) THEN 1 END) AS retained,
       count(CASE WHEN c.churn_date IS NULL OR c.churn_date > last_day(g.m) THEN 1 END) * 100.0 / g.cohort_size
           AS retention_pct
FROM g JOIN c ON c.cohort_month = g.cohort_month
GROUP BY g.cohort_month, g.m, g.cohort_size
