-- Key values (and customer emails) held by two or more rows.
SELECT 'plans' AS table_name, 'plan_id' AS key_column, CAST(plan_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM plans WHERE plan_id IS NOT NULL GROUP BY plan_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_column, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'customers', 'email', email, count(*) FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'subscriptions' AS table_name, 'subscription_id' AS key_column, CAST(subscription_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING count(*) > 1
UNION ALL
SELECT 'support_tickets' AS table_name, 'ticket_id' AS key_column, CAST(ticket_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM support_tickets WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'usage_metrics' AS table_name, 'metric_id' AS key_column, CAST(metric_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM usage_metrics WHERE metric_id IS NOT NULL GROUP BY metric_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_docs' AS table_name, 'customer_id' AS key_column, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM customer_docs WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'sessions' AS table_name, 'session_id' AS key_column, CAST(session_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'product_events' AS table_name, 'event_id' AS key_column, CAST(event_id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM product_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
