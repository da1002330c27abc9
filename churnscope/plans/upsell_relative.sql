-- Engaged free accounts against the mean session length of all sessions.
WITH s AS (SELECT DISTINCT * FROM sessions),
g AS (SELECT CASE WHEN count(duration_mins) > 0 THEN sum(duration_mins) ELSE 30 END AS gs,
             CASE WHEN count(duration_mins) > 0 THEN count(duration_mins) ELSE 1 END AS gn FROM s),
a AS (
    SELECT customer_id, sum(duration_mins) AS d, count(duration_mins) AS nd, count(*) AS total_sessions,
           coalesce(sum(page_views), 0) AS pv
    FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT a.customer_id, c.name, c.country,
       CAST(round_even(CAST(d AS DECIMAL(38,0)) / CAST(nd AS DECIMAL(38,0)), 2) AS DOUBLE) AS avg_session_mins,
       total_sessions, CAST(pv AS BIGINT) AS total_page_views, c.ltv,
       CASE WHEN 2 * d * g.gn >= 3 * g.gs * nd THEN 'High' ELSE 'Medium' END AS upsell_priority
FROM a JOIN customer_docs c ON c.customer_id = a.customer_id CROSS JOIN g
WHERE c.tier = 'free' AND c.churned = false AND nd > 0 AND d * g.gn >= g.gs * nd
ORDER BY avg_session_mins DESC, a.customer_id
