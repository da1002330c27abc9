-- Monthly signups, churns and new MRR on the sparse series of active months.
WITH s AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS month, count(*) AS n FROM customers GROUP BY 1),
c AS (SELECT CAST(date_trunc('month', churn_date) AS DATE) AS month, count(*) AS n FROM customers
      WHERE churn_date IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, sum(mrr) AS m FROM subscriptions
      WHERE status = 'active' GROUP BY 1),
mo AS (SELECT month FROM s UNION SELECT month FROM c UNION SELECT month FROM r),
b AS (
    SELECT mo.month, coalesce(s.n, 0) AS new_customers, coalesce(c.n, 0) AS churned,
           CAST(coalesce(r.m, 0) AS DECIMAL(20,2)) AS new_mrr
    FROM mo LEFT JOIN s USING (month) LEFT JOIN c USING (month) LEFT JOIN r USING (month)),
w AS (
    SELECT *, sum(new_customers) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS cum,
           lag(new_customers) OVER (ORDER BY month) AS prev,
           sum(churned) OVER (ORDER BY month ROWS 2 PRECEDING) AS ch3,
           sum(new_customers) OVER (ORDER BY month ROWS 2 PRECEDING) AS n3
    FROM b)
SELECT month, CAST(new_customers AS BIGINT) AS new_customers, CAST(churned AS BIGINT) AS churned, new_mrr,
       CAST(cum AS BIGINT) AS cumulative_customers, CAST(prev AS BIGINT) AS prev_month_signups,
       CASE WHEN prev > 0 THEN CAST(CAST(sign(new_customers - prev) * ((20000 * abs(new_customers - prev) + prev) // (2 * prev))
                                          AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) END AS mom_growth_pct,
       CASE WHEN n3 > 0 THEN CAST(CAST((20000 * ch3 + n3) // (2 * n3) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) END
           AS rolling_3m_churn_pct
FROM w ORDER BY month
