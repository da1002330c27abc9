-- Share of trimmed, lower-cased ticket categories per tier and churn status.
WITH j AS (
    SELECT p.tier, c.churn_date IS NOT NULL AS churned, lower(trim(t.category)) AS category
    FROM support_tickets t JOIN customers c ON c.customer_id = t.customer_id
    LEFT JOIN plans p ON p.plan_id = c.plan_id)
SELECT tier, churned, category, count(*) AS tickets,
       count(*) / sum(count(*)) OVER (PARTITION BY tier, churned) AS share
FROM j GROUP BY tier, churned, category
