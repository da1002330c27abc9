WITH named AS (
  SELECT customer_id, ltv, lower(name) AS n, lower(split_part(email, '@', 2)) AS d FROM customers
), ranked AS (
  SELECT *, first_value(customer_id) OVER (PARTITION BY n, d ORDER BY ltv DESC NULLS LAST, customer_id) AS keep_id FROM named
)
SELECT customer_id, keep_id,
  (SELECT count(*) FROM subscriptions s WHERE s.customer_id = r.customer_id) AS subscriptions,
  (SELECT count(*) FROM support_tickets s WHERE s.customer_id = r.customer_id) AS tickets,
  (SELECT count(*) FROM usage_metrics s WHERE s.customer_id = r.customer_id) AS usage_rows,
  (SELECT count(DISTINCT session_id) FROM sessions s WHERE s.customer_id = r.customer_id) AS sessions,
  (SELECT count(DISTINCT event_id) FROM product_events s WHERE s.customer_id = r.customer_id) AS events
FROM ranked r WHERE customer_id <> keep_id
