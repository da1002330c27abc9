-- The hundred customers with most sessions, ties by id.
WITH s AS (SELECT DISTINCT * FROM sessions),
a AS (SELECT customer_id, count(*) AS sessions, CAST(coalesce(sum(duration_mins), 0) AS BIGINT) AS total_duration_mins
      FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, customer_id) AS INTEGER) AS position,
       customer_id, sessions, total_duration_mins
FROM a ORDER BY position LIMIT 100
