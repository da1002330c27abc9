-- Customers having every onboarding step up to k, per tier, and conversion from step k - 1.
WITH steps AS (
    SELECT unnest(['signup', 'email_verified', 'profile_completed', 'first_feature_used',
                   'invited_team', 'billing_setup', 'active']) AS funnel_step,
           unnest([1, 2, 3, 4, 5, 6, 7]) AS step_number),
have AS (
    SELECT DISTINCT e.customer_id, s.step_number FROM product_events e JOIN steps s ON s.funnel_step = e.event
    WHERE e.event_type = 'onboarding' AND e.customer_id IS NOT NULL),
c AS (SELECT c.customer_id, p.tier FROM customers c LEFT JOIN plans p ON p.plan_id = c.plan_id),
reach AS (
    SELECT c.tier, s.step_number, s.funnel_step,
           count(CASE WHEN (SELECT count(*) FROM have h WHERE h.customer_id = c.customer_id
                                  AND h.step_number <= s.step_number) = s.step_number THEN 1 END) AS users_reached
    FROM c CROSS JOIN steps s GROUP BY c.tier, s.step_number, s.funnel_step)
SELECT tier, CAST(step_number AS INTEGER) AS step_number, funnel_step, users_reached,
       CASE WHEN lag(users_reached) OVER (PARTITION BY tier ORDER BY step_number) > 0
            THEN users_reached * 100.0 / lag(users_reached) OVER (PARTITION BY tier ORDER BY step_number) END
           AS conversion_pct
FROM reach
