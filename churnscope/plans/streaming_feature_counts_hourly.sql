-- Usage events and distinct users per feature in hourly event-time windows.
WITH e AS (SELECT DISTINCT * FROM product_events WHERE event_type = 'usage')
SELECT date_trunc('hour', "timestamp") AS window_start, event AS feature, count(*) AS events,
       count(DISTINCT customer_id) AS users
FROM e GROUP BY 1, 2
