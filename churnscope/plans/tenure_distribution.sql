-- Box-plot statistics of tenure by tier and churn status.
WITH t AS (SELECT customer_id, count(*) AS n FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY 1),
u AS (
    SELECT customer_id,
           arg_max(login_count, (month, metric_id)) FILTER (WHERE login_count IS NOT NULL) AS login_count,
           arg_max(feature_usage, (month, metric_id)) FILTER (WHERE feature_usage IS NOT NULL) AS feature_usage,
           arg_max(session_mins, (month, metric_id)) FILTER (WHERE session_mins IS NOT NULL) AS session_mins
    FROM usage_metrics WHERE customer_id IS NOT NULL GROUP BY 1),
f AS (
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
LEFT JOIN t ON t.customer_id = c.customer_id LEFT JOIN u ON u.customer_id = c.customer_id)
, q AS (
    SELECT tier, churned, count(tenure_days) AS n, avg(tenure_days) AS mean,
           quantile_cont(CAST(tenure_days AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(tenure_days AS DOUBLE), 0.5) AS median, quantile_cont(CAST(tenure_days AS DOUBLE), 0.75) AS q3
    FROM f WHERE tier IS NOT NULL AND tenure_days IS NOT NULL GROUP BY tier, churned)
SELECT q.tier, q.churned, q.n, CAST(q.mean AS DOUBLE) AS mean, CAST(q.q1 AS DOUBLE) AS q1,
       CAST(q.median AS DOUBLE) AS median, CAST(q.q3 AS DOUBLE) AS q3,
       CAST(min(CASE WHEN tenure_days BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN tenure_days END) AS DOUBLE) AS whisker_low,
       CAST(max(CASE WHEN tenure_days BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN tenure_days END) AS DOUBLE) AS whisker_high,
       count(CASE WHEN tenure_days < q1 - 1.5 * (q3 - q1) OR tenure_days > q3 + 1.5 * (q3 - q1) THEN 1 END) AS n_outliers
FROM q JOIN f USING (tier, churned) WHERE tenure_days IS NOT NULL
GROUP BY q.tier, q.churned, q.n, q.mean, q.q1, q.median, q.q3
