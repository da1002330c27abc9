WITH ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 MONTH) AS s(m)
), life AS (
  SELECT * FROM customers JOIN ends ON signup_date <= month_end AND (churn_date IS NULL OR churn_date > month_end)
)
SELECT customer_id, month_end,
  (SELECT arg_max(struct_pack(t := p.tier), (s.start_date, s.subscription_id)) FROM subscriptions s LEFT JOIN plans p USING (plan_id)
   WHERE s.customer_id = l.customer_id AND start_date <= month_end AND (end_date IS NULL OR end_date > month_end)).t AS tier,
  month_end - signup_date AS tenure_days,
  coalesce((SELECT sum(mrr) FROM subscriptions s WHERE s.customer_id = l.customer_id AND start_date <= month_end
            AND (end_date IS NULL OR end_date > month_end)), 0) AS mrr,
  (SELECT count(*) FROM support_tickets t WHERE t.customer_id = l.customer_id
   AND CAST(created_at AS DATE) BETWEEN month_end - 89 AND month_end) AS tickets_90d,
  coalesce((SELECT arg_max(login_count, (u.month, u.metric_id)) FROM usage_metrics u WHERE u.customer_id = l.customer_id
            AND u.month <= month_end AND login_count IS NOT NULL), 0) AS login_count,
  coalesce((SELECT arg_max(feature_usage, (u.month, u.metric_id)) FROM usage_metrics u WHERE u.customer_id = l.customer_id
            AND u.month <= month_end AND feature_usage IS NOT NULL), 0) AS feature_usage,
  coalesce((SELECT arg_max(session_mins, (u.month, u.metric_id)) FROM usage_metrics u WHERE u.customer_id = l.customer_id
            AND u.month <= month_end AND session_mins IS NOT NULL), 0) AS session_mins,
  CASE WHEN month_end + 90 <= DATE '2024-03-01' THEN churn_date IS NOT NULL AND churn_date <= month_end + 90 END AS churned_90d
FROM life l
