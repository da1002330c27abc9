WITH wanted AS (
  SELECT customer_id, name, tier, signup_date, churn_date IS NOT NULL AS churned, ltv, country FROM customers LEFT JOIN plans USING (plan_id)
)
SELECT customer_id, 'insert' AS action, CAST([] AS VARCHAR[]) AS changed FROM wanted WHERE customer_id NOT IN (SELECT customer_id FROM customer_docs)
UNION ALL
SELECT customer_id, 'delete', [] FROM customer_docs WHERE customer_id NOT IN (SELECT customer_id FROM wanted)
UNION ALL
SELECT customer_id, 'update', list_filter([
    CASE WHEN w.name IS DISTINCT FROM d.name THEN 'name' END, CASE WHEN w.tier IS DISTINCT FROM d.tier THEN 'tier' END,
    CASE WHEN w.signup_date IS DISTINCT FROM d.signup_date THEN 'signup_date' END, CASE WHEN w.churned IS DISTINCT FROM d.churned THEN 'churned' END,
    CASE WHEN w.ltv IS DISTINCT FROM d.ltv THEN 'ltv' END, CASE WHEN w.country IS DISTINCT FROM d.country THEN 'country' END], lambda f: f IS NOT NULL) AS fields
FROM wanted w JOIN customer_docs d USING (customer_id) WHERE len(fields) > 0
