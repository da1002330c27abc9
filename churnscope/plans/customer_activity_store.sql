WITH seen AS (
  SELECT customer_id, 1 AS s, 0 AS e, duration_mins AS mins, session_start AS t FROM (SELECT DISTINCT ON (session_id) * FROM sessions)
  UNION ALL
  SELECT customer_id, 0, 1, NULL, "timestamp" FROM (SELECT DISTINCT ON (event_id) * FROM product_events)
)
SELECT customer_id, sum(s) AS sessions, coalesce(sum(mins), 0) AS session_mins, sum(e) AS events, min(t) AS first_seen, max(t) AS last_seen
FROM seen WHERE customer_id IS NOT NULL GROUP BY customer_id
