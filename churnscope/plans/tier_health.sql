-- Churn, LTV, active MRR and tickets per plan, each customer counted once.
WITH act AS (
    SELECT customer_id, sum(mrr) AS mrr_sum FROM subscriptions
    WHERE status = 'active' AND customer_id IS NOT NULL GROUP BY customer_id),
tix AS (
    SELECT customer_id, count(*) AS t FROM support_tickets
    WHERE customer_id IS NOT NULL GROUP BY customer_id),
per AS (
    SELECT c.customer_id, c.churn_date, c.ltv, p.tier, p.plan_name, p.monthly_price,
           a.mrr_sum, coalesce(x.t, 0) AS t
    FROM customers c JOIN plans p ON c.plan_id = p.plan_id
    LEFT JOIN act a ON a.customer_id = c.customer_id
    LEFT JOIN tix x ON x.customer_id = c.customer_id),
g AS (
    SELECT tier, plan_name, min(monthly_price) AS price, count(*) AS n, count(churn_date) AS ch,
           sum(ltv) AS ltv_sum, count(ltv) AS ltv_n, sum(mrr_sum) AS mrr, sum(t) AS tickets
    FROM per GROUP BY tier, plan_name)
SELECT tier, plan_name, n AS total_customers, ch AS churned_customers,
       CAST(CAST((2000 * ch + n) // (2 * n) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) AS churn_rate_pct,
       CAST(round(ltv_sum / CAST(ltv_n AS DECIMAL(18,0)), 2) AS DECIMAL(14,2)) AS avg_ltv,
       CAST(mrr AS DECIMAL(20,2)) AS total_mrr,
       CAST(tickets AS BIGINT) AS total_tickets,
       CAST(CAST((200 * tickets + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS tickets_per_customer
FROM g ORDER BY price, plan_name
