-- Distinct accounts with a usage event per calendar day and tier.
WITH e AS (SELECT DISTINCT * FROM product_events WHERE event_type = 'usage')
SELECT CAST("timestamp" AS DATE) AS day, tier, count(DISTINCT customer_id) AS active_users, count(*) AS events
FROM e GROUP BY 1, 2
