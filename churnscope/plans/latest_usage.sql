-- Each measure from the newest usage row (by month, then metric_id) where it is set.
WITH u AS (SELECT * FROM usage_metrics WHERE customer_id IS NOT NULL)
SELECT customer_id, max(month) AS latest_month,
       arg_max(login_count, (month, metric_id)) FILTER (WHERE login_count IS NOT NULL) AS login_count,
       arg_max(feature_usage, (month, metric_id)) FILTER (WHERE feature_usage IS NOT NULL) AS feature_usage,
       arg_max(session_mins, (month, metric_id)) FILTER (WHERE session_mins IS NOT NULL) AS session_mins
FROM u GROUP BY customer_id
