-- Plain per-customer window: a new session after more than 30 minutes of silence.
WITH e AS (SELECT DISTINCT event_id, customer_id, "timestamp" AS ts FROM product_events WHERE customer_id IS NOT NULL),
f AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
    FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY ts, event_id)),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY customer_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM g GROUP BY customer_id, sid
