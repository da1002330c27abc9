SELECT subscription_id, customer_id, status, start_date AS change_date,
  (SELECT count(*) FROM support_tickets t WHERE t.customer_id = s.customer_id AND created_at >= start_date - 90 AND created_at < start_date) AS tickets
FROM subscriptions s WHERE customer_id IS NOT NULL AND status IN ('downgraded', 'upgraded')
