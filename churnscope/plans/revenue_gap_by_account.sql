WITH ids AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM subscriptions), g AS (
  SELECT i.customer_id, c.customer_id IS NOT NULL AS in_customers, CASE WHEN c.customer_id IS NOT NULL THEN churn_date IS NOT NULL END AS churned,
    (SELECT count(*) FROM subscriptions s WHERE s.customer_id IS NOT DISTINCT FROM i.customer_id AND status = 'active') AS active_subscriptions,
    coalesce((SELECT sum(mrr) FROM subscriptions s WHERE s.customer_id IS NOT DISTINCT FROM i.customer_id AND status = 'active'), 0) AS billed_mrr,
    CASE WHEN churn_date IS NULL THEN coalesce(monthly_price, 0) ELSE 0 END AS list_mrr
  FROM ids i LEFT JOIN customers c ON c.customer_id = i.customer_id LEFT JOIN plans p ON p.plan_id = c.plan_id
)
SELECT *, billed_mrr - list_mrr AS gap FROM g WHERE billed_mrr <> list_mrr
