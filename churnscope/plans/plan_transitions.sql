-- Downgrades and upgrades by the tier of the first non-change subscription and the new tier.
WITH s AS (SELECT * FROM subscriptions WHERE customer_id IS NOT NULL),
base AS (
    SELECT customer_id, arg_min(plan_id, (start_date, subscription_id)) AS from_plan
    FROM s WHERE coalesce(status IN ('downgraded', 'upgraded'), false) = false GROUP BY customer_id),
ch AS (SELECT * FROM s WHERE status IN ('downgraded', 'upgraded'))
SELECT pf.tier AS from_tier, pt.tier AS to_tier, ch.status, count(*) AS transitions,
       count(DISTINCT ch.customer_id) AS customers
FROM ch LEFT JOIN base b ON b.customer_id = ch.customer_id
LEFT JOIN plans pf ON pf.plan_id = b.from_plan LEFT JOIN plans pt ON pt.plan_id = ch.plan_id
GROUP BY 1, 2, 3
