-- Early churn by the number of distinct onboarding steps an account has.
WITH d AS (
    SELECT customer_id, count(DISTINCT event) AS depth FROM product_events
    WHERE event_type = 'onboarding' AND customer_id IS NOT NULL
      AND event IN ('signup', 'email_verified', 'profile_completed', 'first_feature_used',
                    'invited_team', 'billing_setup', 'active')
    GROUP BY customer_id),
c AS (
    SELECT CAST(coalesce(d.depth, 0) AS INTEGER) AS depth,
           c.churn_date BETWEEN c.signup_date AND c.signup_date + INTERVAL 90 DAY AS early
    FROM customers c LEFT JOIN d ON d.customer_id = c.customer_id)
SELECT depth, count(*) AS customers, count(CASE WHEN early THEN 1 END) AS churned_90d,
       count(CASE WHEN early THEN 1 END) * 100.0 / count(*) AS churn_90d_pct
FROM c GROUP BY depth
