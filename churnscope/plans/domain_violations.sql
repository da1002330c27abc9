-- Tier, status and severity values outside their allowed lists, compared exactly.
SELECT 'plans' AS table_name, 'tier' AS column_name, tier AS value, count(*) AS rows FROM plans
WHERE tier IS NOT NULL AND tier NOT IN ('free', 'starter', 'pro', 'enterprise') GROUP BY tier
UNION ALL
SELECT 'subscriptions', 'status', status, count(*) FROM subscriptions
WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled', 'downgraded', 'upgraded') GROUP BY status
UNION ALL
SELECT 'support_tickets', 'severity', severity, count(*) FROM support_tickets
WHERE severity IS NOT NULL AND severity NOT IN ('low', 'medium', 'high', 'critical') GROUP BY severity
