WITH activity AS (
  SELECT DISTINCT 'sessions' AS collection, session_id AS id, customer_id, tier, CAST(session_start AS DATE) AS day FROM sessions
  UNION ALL
  SELECT DISTINCT 'product_events', event_id, customer_id, tier, CAST("timestamp" AS DATE) FROM product_events
), held AS (
  SELECT a.collection, a.id, arg_max(struct_pack(t := p.tier), (s.start_date, s.subscription_id)).t AS held_tier
  FROM activity a JOIN subscriptions s ON s.customer_id = a.customer_id AND s.start_date <= a.day AND (s.end_date IS NULL OR s.end_date > a.day)
  LEFT JOIN plans p USING (plan_id) GROUP BY ALL
)
SELECT collection, tier AS logged_tier, held_tier, count(*) AS row_count, count(DISTINCT customer_id) AS customers
FROM activity LEFT JOIN held USING (collection, id) GROUP BY ALL
