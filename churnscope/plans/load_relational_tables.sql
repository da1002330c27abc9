-- Rows read, quarantined and written per relational table under the declared constraints.
WITH p_bad AS (
    SELECT plan_id FROM plans
    WHERE plan_id IS NULL OR plan_name IS NULL OR tier IS NULL OR monthly_price IS NULL
       OR tier NOT IN ('free', 'starter', 'pro', 'enterprise')
       OR plan_id IN (SELECT plan_id FROM plans GROUP BY plan_id HAVING count(*) > 1)),
p_clean AS (SELECT * FROM plans WHERE plan_id NOT IN (SELECT plan_id FROM p_bad WHERE plan_id IS NOT NULL)
                                   AND plan_id IS NOT NULL),
c_flag AS (
    SELECT *, (name IS NULL OR email IS NULL OR signup_date IS NULL
               OR customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                  GROUP BY customer_id HAVING count(*) > 1)
               OR email IN (SELECT email FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
               OR length(name) > 100 OR length(email) > 150 OR length(country) > 50
               OR (plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM p_clean))) AS bad
    FROM customers),
c_clean AS (SELECT customer_id FROM c_flag WHERE NOT coalesce(bad, false)),
s_flag AS (
    SELECT (start_date IS NULL OR mrr IS NULL
            OR subscription_id IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL
                                   GROUP BY subscription_id HAVING count(*) > 1)
            OR (status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'downgraded', 'upgraded'))
            OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c_clean))
            OR (plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM p_clean))) AS bad
    FROM subscriptions),
t_flag AS (
    SELECT (created_at IS NULL
            OR ticket_id IN (SELECT ticket_id FROM support_tickets WHERE ticket_id IS NOT NULL
                             GROUP BY ticket_id HAVING count(*) > 1)
            OR (severity IS NOT NULL AND severity NOT IN ('low', 'medium', 'high', 'critical'))
            OR length(category) > 50
            OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c_clean))) AS bad
    FROM support_tickets),
u_flag AS (
    SELECT (month IS NULL
            OR metric_id IN (SELECT metric_id FROM usage_metrics WHERE metric_id IS NOT NULL
                             GROUP BY metric_id HAVING count(*) > 1)
            OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c_clean))) AS bad
    FROM usage_metrics)
SELECT 'plans' AS table_name, (SELECT count(*) FROM plans) AS rows_read,
       (SELECT count(*) FROM plans) - (SELECT count(*) FROM p_clean) AS rows_quarantined,
       (SELECT count(*) FROM p_clean) AS rows_written
UNION ALL SELECT 'customers', count(*), count(*) FILTER (WHERE coalesce(bad, false)),
                 count(*) FILTER (WHERE NOT coalesce(bad, false)) FROM c_flag
UNION ALL SELECT 'subscriptions', count(*), count(*) FILTER (WHERE coalesce(bad, false)),
                 count(*) FILTER (WHERE NOT coalesce(bad, false)) FROM s_flag
UNION ALL SELECT 'support_tickets', count(*), count(*) FILTER (WHERE coalesce(bad, false)),
                 count(*) FILTER (WHERE NOT coalesce(bad, false)) FROM t_flag
UNION ALL SELECT 'usage_metrics', count(*), count(*) FILTER (WHERE coalesce(bad, false)),
                 count(*) FILTER (WHERE NOT coalesce(bad, false)) FROM u_flag
