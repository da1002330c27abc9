-- NULLs in the NOT NULL columns of the relational schema.
SELECT 'plans' AS table_name, CAST(plan_id AS BIGINT) AS row_id, c AS column_name FROM (
    SELECT plan_id, 'plan_id' AS c FROM plans WHERE plan_id IS NULL
    UNION ALL SELECT plan_id, 'plan_name' FROM plans WHERE plan_name IS NULL
    UNION ALL SELECT plan_id, 'tier' FROM plans WHERE tier IS NULL
    UNION ALL SELECT plan_id, 'monthly_price' FROM plans WHERE monthly_price IS NULL)
UNION ALL SELECT 'customers', customer_id, 'name' FROM customers WHERE name IS NULL
UNION ALL SELECT 'customers', customer_id, 'email' FROM customers WHERE email IS NULL
UNION ALL SELECT 'customers', customer_id, 'signup_date' FROM customers WHERE signup_date IS NULL
UNION ALL SELECT 'subscriptions', subscription_id, 'start_date' FROM subscriptions WHERE start_date IS NULL
UNION ALL SELECT 'subscriptions', subscription_id, 'mrr' FROM subscriptions WHERE mrr IS NULL
UNION ALL SELECT 'support_tickets', ticket_id, 'created_at' FROM support_tickets WHERE created_at IS NULL
UNION ALL SELECT 'usage_metrics', metric_id, 'month' FROM usage_metrics WHERE month IS NULL
