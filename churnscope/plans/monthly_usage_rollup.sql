WITH s AS (
  SELECT customer_id, CAST(date_trunc('month', session_start) AS DATE) AS month, sum(duration_mins) AS mins
  FROM (SELECT DISTINCT ON (session_id) * FROM sessions) WHERE customer_id IS NOT NULL GROUP BY ALL
), e AS (
  SELECT customer_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) FILTER (event = 'login') AS logins,
    count(*) FILTER (event IN ('feature_click', 'report_generated', 'export_done')) AS features
  FROM (SELECT DISTINCT ON (event_id) * FROM product_events) WHERE customer_id IS NOT NULL AND event_type = 'usage' GROUP BY ALL
), k AS (SELECT customer_id, month FROM s UNION SELECT customer_id, month FROM e)
SELECT k.customer_id, k.month, coalesce(logins, 0) AS login_count, coalesce(features, 0) AS feature_usage,
  CASE WHEN s.customer_id IS NULL THEN 0 ELSE mins END AS session_mins
FROM k LEFT JOIN s USING (customer_id, month) LEFT JOIN e USING (customer_id, month)
