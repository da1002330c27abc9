-- Plain windows over the whole table: ranks within tier and overall, tier mean, running total.
WITH c AS (
    SELECT c.customer_id, c.name, p.tier, c.ltv
    FROM customers c JOIN plans p ON c.plan_id = p.plan_id)
SELECT customer_id, name, tier, ltv,
       CAST(rank() OVER (PARTITION BY tier ORDER BY ltv DESC NULLS FIRST) AS INTEGER) AS tier_rank,
       CAST(dense_rank() OVER (ORDER BY ltv DESC NULLS FIRST) AS INTEGER) AS overall_rank,
       CAST(round(avg(ltv) OVER (PARTITION BY tier), 2) AS DECIMAL(14,2)) AS avg_tier_ltv,
       CAST(round(ltv - sum(ltv) OVER (PARTITION BY tier)
                  / CAST(count(ltv) OVER (PARTITION BY tier) AS DECIMAL(18,0)), 2) AS DECIMAL(14,2)) AS vs_tier_avg,
       CAST(sum(ltv) OVER (PARTITION BY tier ORDER BY ltv DESC NULLS FIRST, customer_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS running_tier_ltv
FROM c
ORDER BY tier, tier_rank, customer_id
