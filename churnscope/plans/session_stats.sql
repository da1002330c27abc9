-- Session statistics per tier, each session_id once; means half-even at 2 places.
WITH s AS (SELECT DISTINCT * FROM sessions),
g AS (
    SELECT tier, count(*) AS total_sessions, sum(duration_mins) AS d, count(duration_mins) AS nd,
           sum(page_views) AS pv, count(page_views) AS npv, count(DISTINCT customer_id) AS unique_customers
    FROM s GROUP BY tier)
SELECT tier, total_sessions,
       CASE WHEN nd > 0 THEN CAST(round_even(CAST(d AS DECIMAL(38,0)) / CAST(nd AS DECIMAL(38,0)), 2) AS DOUBLE) END
           AS avg_duration_mins,
       CAST(coalesce(d, 0) AS BIGINT) AS total_duration_mins,
       CASE WHEN npv > 0 THEN CAST(round_even(CAST(pv AS DECIMAL(38,0)) / CAST(npv AS DECIMAL(38,0)), 2) AS DOUBLE) END
           AS avg_page_views,
       unique_customers
FROM g ORDER BY total_sessions DESC, tier
