-- Recent usage users and events per feature, nested under each tier.
WITH e AS (
    SELECT DISTINCT event_id, tier, event, customer_id FROM product_events
    WHERE event_type = 'usage' AND "timestamp" >= TIMESTAMP '2023-12-02 00:00:00'),
f AS (
    SELECT tier, event, count(DISTINCT customer_id) AS unique_users, count(*) AS total_events
    FROM e GROUP BY tier, event)
SELECT tier,
       list(struct_pack(feature := event, unique_users := unique_users, total_events := total_events)
            ORDER BY event NULLS FIRST) AS features,
       CAST(sum(unique_users) AS BIGINT) AS total_active_users
FROM f GROUP BY tier ORDER BY total_active_users DESC, tier NULLS FIRST
