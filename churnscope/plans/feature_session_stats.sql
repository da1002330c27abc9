-- Sessions, minutes, page views and customers per feature as stored.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT feature_used, count(*) AS sessions, CAST(coalesce(sum(duration_mins), 0) AS BIGINT) AS total_duration_mins,
       avg(duration_mins) AS avg_duration_mins, avg(page_views) AS avg_page_views,
       count(DISTINCT customer_id) AS customers
FROM s GROUP BY feature_used
