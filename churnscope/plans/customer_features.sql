-- One enriched row per customer, tenure to 2024-03-01 while active.
WITH t AS (SELECT customer_id, count(*) AS n FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY 1),
u AS (
    SELECT customer_id,
           arg_max(login_count, (month, metric_id)) FILTER (WHERE login_count IS NOT NULL) AS login_count,
           arg_max(feature_usage, (month, metric_id)) FILTER (WHERE feature_usage IS NOT NULL) AS feature_usage,
           arg_max(session_mins, (month, metric_id)) FILTER (WHERE session_mins IS NOT NULL) AS session_mins
    FROM usage_metrics WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.name, c.email, c.plan_id, c.signup_date, c.churn_date, c.country, c.ltv,
       CAST(c.churn_date - c.signup_date AS INTEGER) AS days_to_churn,
       c.churn_date IS NOT NULL AS churned,
       CAST(CASE WHEN c.churn_date IS NOT NULL THEN c.churn_date - c.signup_date
                 ELSE DATE '2024-03-01' - c.signup_date END AS INTEGER) AS tenure_days,
       p.tier, p.monthly_price,
       CAST(coalesce(t.n, 0) AS BIGINT) AS ticket_count,
       CAST(coalesce(u.login_count, 0) AS INTEGER) AS login_count,
       CAST(coalesce(u.feature_usage, 0) AS INTEGER) AS feature_usage,
       CAST(coalesce(u.session_mins, 0) AS DECIMAL(10,2)) AS session_mins
FROM customers c LEFT JOIN plans p ON p.plan_id = c.plan_id
LEFT JOIN t ON t.customer_id = c.customer_id LEFT JOIN u ON u.customer_id = c.customer_id
