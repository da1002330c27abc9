-- Non-NULL references that match no parent row.
SELECT 'customers' AS table_name, 'plan_id' AS column_name, customer_id AS row_id, CAST(plan_id AS BIGINT) AS missing_value
FROM customers WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans)
UNION ALL
SELECT 'subscriptions', 'plan_id', subscription_id, CAST(plan_id AS BIGINT) FROM subscriptions
WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans)
UNION ALL
SELECT 'subscriptions', 'customer_id', subscription_id, customer_id FROM subscriptions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'support_tickets', 'customer_id', ticket_id, customer_id FROM support_tickets
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'usage_metrics', 'customer_id', metric_id, customer_id FROM usage_metrics
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
