-- The original four-table join, aggregated after the join multiplies rows.
WITH cp AS (
    SELECT c.*, p.tier, p.plan_name, p.monthly_price
    FROM customers c JOIN plans p ON c.plan_id = p.plan_id),
j AS (
    SELECT cp.customer_id, cp.tier, cp.plan_name, cp.monthly_price, cp.ltv, s.mrr, t.ticket_id
    FROM cp
    LEFT JOIN subscriptions s ON s.customer_id = cp.customer_id AND s.status = 'active'
    LEFT JOIN support_tickets t ON t.customer_id = cp.customer_id),
g AS (
    SELECT tier, plan_name, min(monthly_price) AS price, sum(ltv) AS ltv_sum, count(ltv) AS ltv_n,
           sum(mrr) AS mrr, count(ticket_id) AS tickets
    FROM j GROUP BY tier, plan_name),
k AS (
    SELECT p.tier, p.plan_name, count(*) AS n, count(c.churn_date) AS ch
    FROM customers c JOIN plans p ON c.plan_id = p.plan_id GROUP BY p.tier, p.plan_name)
SELECT g.tier, g.plan_name, k.n AS total_customers, k.ch AS churned_customers,
       CAST(CAST((2000 * k.ch + k.n) // (2 * k.n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS churn_rate_pct,
       CAST(round(ltv_sum / CAST(ltv_n AS DECIMAL(18,0)), 2) AS DECIMAL(14,2)) AS avg_ltv,
       CAST(mrr AS DECIMAL(20,2)) AS total_mrr,
       CAST(tickets AS BIGINT) AS total_tickets,
       CAST(CAST((200 * tickets + k.n) // (2 * k.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS tickets_per_customer
FROM g JOIN k ON g.tier = k.tier AND g.plan_name = k.plan_name
ORDER BY price, g.plan_name
