-- Tickets in the 90 days before churn (or before 2024-03-01 while active) per tier and churn status.
WITH c AS (
    SELECT c.customer_id, p.tier, c.churn_date IS NOT NULL AS churned, coalesce(c.churn_date, DATE '2024-03-01') AS anchor
    FROM customers c LEFT JOIN plans p ON p.plan_id = c.plan_id),
n AS (
    SELECT c.customer_id, c.tier, c.churned, count(t.ticket_id) AS n
    FROM c LEFT JOIN support_tickets t ON t.customer_id = c.customer_id
     AND t.created_at >= CAST(c.anchor - INTERVAL 90 DAY AS TIMESTAMP) AND t.created_at < CAST(c.anchor AS TIMESTAMP)
    GROUP BY c.customer_id, c.tier, c.churned)
SELECT tier, churned, count(*) AS accounts, CAST(sum(n) AS BIGINT) AS tickets, sum(n) / count(*) AS tickets_per_account
FROM n GROUP BY tier, churned
