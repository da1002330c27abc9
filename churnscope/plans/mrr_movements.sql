-- Month-end MRR per customer over the calendar (plain range join), classified against the month before.
WITH cal AS (
    SELECT CAST(generate_series AS DATE) AS month
    FROM generate_series((SELECT CAST(date_trunc('month', min(start_date)) AS DATE) FROM subscriptions),
                         DATE '2024-02-01', INTERVAL 1 MONTH)),
ids AS (SELECT DISTINCT customer_id FROM subscriptions WHERE customer_id IS NOT NULL),
m AS (
    SELECT i.customer_id, cal.month, coalesce(sum(s.mrr), 0) AS mrr
    FROM ids i CROSS JOIN cal LEFT JOIN subscriptions s
      ON s.customer_id = i.customer_id AND s.start_date <= last_day(cal.month)
     AND (s.end_date IS NULL OR s.end_date > last_day(cal.month))
    GROUP BY i.customer_id, cal.month),
d AS (SELECT *, mrr - coalesce(lag(mrr) OVER (PARTITION BY customer_id ORDER BY month), 0) AS d,
             coalesce(lag(mrr) OVER (PARTITION BY customer_id ORDER BY month), 0) AS before FROM m),
k AS (
    SELECT d.customer_id, month, d.d,
           CASE WHEN dense_rank() OVER (PARTITION BY d.customer_id ORDER BY month) = 1 THEN 'new'
                WHEN before = 0 THEN 'returning' WHEN mrr = 0 THEN 'churned'
                WHEN d.d > 0 THEN 'expansion' ELSE 'contraction' END AS kind, p.tier
    FROM d LEFT JOIN customers c ON c.customer_id = d.customer_id LEFT JOIN plans p ON p.plan_id = c.plan_id
    WHERE d.d <> 0)
SELECT month, tier,
       CAST(coalesce(sum(CASE WHEN kind = 'new' THEN d END), 0) AS DECIMAL(22,2)) AS new_mrr,
       CAST(coalesce(sum(CASE WHEN kind = 'returning' THEN d END), 0) AS DECIMAL(22,2)) AS returning_mrr,
       CAST(coalesce(sum(CASE WHEN kind = 'expansion' THEN d END), 0) AS DECIMAL(22,2)) AS expansion_mrr,
       CAST(-coalesce(sum(CASE WHEN kind = 'contraction' THEN d END), 0) AS DECIMAL(22,2)) AS contraction_mrr,
       CAST(-coalesce(sum(CASE WHEN kind = 'churned' THEN d END), 0) AS DECIMAL(22,2)) AS churned_mrr,
       CAST(sum(d) AS DECIMAL(22,2)) AS net_change,
       count(DISTINCT CASE WHEN kind = 'new' THEN customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN kind = 'returning' THEN customer_id END) AS returning_customers,
       count(DISTINCT CASE WHEN kind = 'churned' THEN customer_id END) AS churned_customers
FROM k GROUP BY month, tier
