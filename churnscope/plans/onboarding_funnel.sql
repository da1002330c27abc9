-- Users having each onboarding step per tier, retained beside churned.
WITH g AS (
    SELECT tier, event AS funnel_step,
           count(DISTINCT CASE WHEN churned = false THEN customer_id END) AS retained_users,
           count(DISTINCT CASE WHEN churned = true THEN customer_id END) AS churned_users
    FROM product_events WHERE event_type = 'onboarding' GROUP BY tier, event)
SELECT tier, funnel_step, retained_users, churned_users, retained_users + churned_users AS total_users
FROM g ORDER BY tier NULLS FIRST, total_users DESC, funnel_step NULLS FIRST
