-- Events, late arrivals and the largest delay per event day.
WITH e AS (SELECT DISTINCT * FROM product_events),
d AS (SELECT CAST("timestamp" AS DATE) AS day, epoch_us(received_at) - epoch_us("timestamp") AS us FROM e)
SELECT day, count(*) AS events, count(CASE WHEN us > 86400000000 THEN 1 END) AS late_events,
       max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY day
