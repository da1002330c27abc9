-- Account documents with their sessions nested by start time, then id.
WITH s AS (SELECT DISTINCT * FROM sessions WHERE customer_id IS NOT NULL),
n AS (
    SELECT customer_id,
           list(struct_pack(session_id := session_id, session_start := session_start, duration_mins := duration_mins,
                            feature_used := feature_used, page_views := page_views)
                ORDER BY session_start, session_id) AS sessions
    FROM s GROUP BY customer_id)
SELECT d.customer_id, d.tier, coalesce(n.sessions, []) AS sessions
FROM customer_docs d LEFT JOIN n ON n.customer_id = d.customer_id
