WITH t AS (
  SELECT customer_id, min("timestamp") FILTER (event = 'email_verified') AS verified_at,
    min("timestamp") FILTER (event IN ('profile_completed', 'first_feature_used', 'invited_team', 'billing_setup', 'active')) AS resumed_at
  FROM product_events WHERE event_type = 'onboarding' AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, verified_at, verified_at + INTERVAL 48 HOUR AS nudge_at, resumed_at FROM t
WHERE verified_at + INTERVAL 48 HOUR <= TIMESTAMP '2024-03-01' AND (resumed_at IS NULL OR resumed_at > verified_at + INTERVAL 48 HOUR)
