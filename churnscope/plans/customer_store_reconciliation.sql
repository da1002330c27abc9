-- Accounts missing on one side or differing between the relational row and the document.
WITH r AS (
    SELECT c.customer_id, c.name, p.tier, c.churn_date IS NOT NULL AS churned, c.ltv, c.country
    FROM customers c LEFT JOIN plans p ON c.plan_id = p.plan_id),
j AS (
    SELECT coalesce(r.customer_id, d.customer_id) AS customer_id,
           r.customer_id IS NOT NULL AS in_customers, d.customer_id IS NOT NULL AS in_docs,
           r.name AS rn, d.name AS dn, r.tier AS rt, d.tier AS dt, r.churned AS rc, d.churned AS dc,
           r.ltv AS rl, d.ltv AS dl, r.country AS ro, d.country AS do_
    FROM r FULL JOIN customer_docs d ON r.customer_id = d.customer_id),
f AS (
    SELECT customer_id, in_customers, in_docs,
           in_customers AND in_docs AND rn IS DISTINCT FROM dn AS name_differs,
           in_customers AND in_docs AND rt IS DISTINCT FROM dt AS tier_differs,
           in_customers AND in_docs AND rc IS DISTINCT FROM dc AS churned_differs,
           in_customers AND in_docs AND rl IS DISTINCT FROM dl AS ltv_differs,
           in_customers AND in_docs AND ro IS DISTINCT FROM do_ AS country_differs
    FROM j)
SELECT * FROM f
WHERE NOT in_customers OR NOT in_docs OR name_differs OR tier_differs OR churned_differs
   OR ltv_differs OR country_differs
