-- Declared type of every relational column and the non-NULL values that do not fit it.
SELECT 'plans' AS table_name, 'plan_id' AS column_name, 'int' AS declared_type, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'plans', 'plan_name', 'varchar(50)', count(CASE WHEN length(plan_name) > 50 THEN 1 END) FROM plans
UNION ALL SELECT 'plans', 'tier', 'varchar(20)', count(CASE WHEN length(tier) > 20 THEN 1 END) FROM plans
UNION ALL SELECT 'plans', 'monthly_price', 'numeric(10,2)', count(CASE WHEN abs(monthly_price) >= 100000000 THEN 1 END) FROM plans
UNION ALL SELECT 'customers', 'customer_id', 'bigint', 0
UNION ALL SELECT 'customers', 'name', 'varchar(100)', count(CASE WHEN length(name) > 100 THEN 1 END) FROM customers
UNION ALL SELECT 'customers', 'email', 'varchar(150)', count(CASE WHEN length(email) > 150 THEN 1 END) FROM customers
UNION ALL SELECT 'customers', 'plan_id', 'int', 0
UNION ALL SELECT 'customers', 'signup_date', 'date', 0
UNION ALL SELECT 'customers', 'churn_date', 'date', 0
UNION ALL SELECT 'customers', 'country', 'varchar(50)', count(CASE WHEN length(country) > 50 THEN 1 END) FROM customers
UNION ALL SELECT 'customers', 'ltv', 'numeric(12,2)', count(CASE WHEN abs(ltv) >= 10000000000 THEN 1 END) FROM customers
UNION ALL SELECT 'subscriptions', 'subscription_id', 'bigint', 0
UNION ALL SELECT 'subscriptions', 'customer_id', 'bigint', 0
UNION ALL SELECT 'subscriptions', 'plan_id', 'int', 0
UNION ALL SELECT 'subscriptions', 'start_date', 'date', 0
UNION ALL SELECT 'subscriptions', 'end_date', 'date', 0
UNION ALL SELECT 'subscriptions', 'mrr', 'numeric(10,2)', count(CASE WHEN abs(mrr) >= 100000000 THEN 1 END) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'status', 'varchar(20)', count(CASE WHEN length(status) > 20 THEN 1 END) FROM subscriptions
UNION ALL SELECT 'support_tickets', 'ticket_id', 'bigint', 0
UNION ALL SELECT 'support_tickets', 'customer_id', 'bigint', 0
UNION ALL SELECT 'support_tickets', 'created_at', 'timestamp', 0
UNION ALL SELECT 'support_tickets', 'resolved_at', 'timestamp', 0
UNION ALL SELECT 'support_tickets', 'category', 'varchar(50)', count(CASE WHEN length(category) > 50 THEN 1 END) FROM support_tickets
UNION ALL SELECT 'support_tickets', 'severity', 'varchar(20)', count(CASE WHEN length(severity) > 20 THEN 1 END) FROM support_tickets
UNION ALL SELECT 'usage_metrics', 'metric_id', 'bigint', 0
UNION ALL SELECT 'usage_metrics', 'customer_id', 'bigint', 0
UNION ALL SELECT 'usage_metrics', 'month', 'date', 0
UNION ALL SELECT 'usage_metrics', 'login_count', 'int', 0
UNION ALL SELECT 'usage_metrics', 'feature_usage', 'int', 0
UNION ALL SELECT 'usage_metrics', 'session_mins', 'numeric(10,2)', count(CASE WHEN abs(session_mins) >= 100000000 THEN 1 END) FROM usage_metrics
