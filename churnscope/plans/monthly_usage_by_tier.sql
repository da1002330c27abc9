-- Monthly usage per tier from rows of known customers.
SELECT CAST(date_trunc('month', u.month) AS DATE) AS month, p.tier,
       count(DISTINCT u.customer_id) AS accounts, count(*) AS rows,
       CAST(coalesce(sum(u.login_count), 0) AS BIGINT) AS logins,
       CAST(coalesce(sum(u.feature_usage), 0) AS BIGINT) AS feature_uses,
       CAST(coalesce(sum(u.session_mins), 0) AS DECIMAL(22,2)) AS session_mins
FROM usage_metrics u JOIN customers c ON c.customer_id = u.customer_id
LEFT JOIN plans p ON p.plan_id = c.plan_id
GROUP BY 1, 2
