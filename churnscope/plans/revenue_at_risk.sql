WITH known AS (
  SELECT tier, monthly_price, churn_date IS NOT NULL AS churned, coalesce(churn_date, DATE '2024-03-01') - signup_date AS tenure
  FROM customers JOIN plans USING (plan_id) WHERE tier IS NOT NULL AND coalesce(churn_date, DATE '2024-03-01') >= signup_date
), steps AS (
  SELECT tier, tenure, 1 - gone / (SELECT count(*) FROM known k WHERE k.tier = e.tier AND k.tenure >= e.tenure) AS stay
  FROM (SELECT tier, tenure, count(*) AS gone FROM known WHERE churned GROUP BY ALL) e
), days AS (
  SELECT DISTINCT tier, tenure + h AS day FROM known, (SELECT unnest([0, 30, 90, 180, 365]) AS h) WHERE NOT churned
), survival AS (
  SELECT d.tier, day, coalesce(product(stay), 1) AS s FROM days d LEFT JOIN steps e ON e.tier = d.tier AND e.tenure <= d.day GROUP BY ALL
)
SELECT k.tier, h AS horizon_days, count(*) AS accounts, sum(monthly_price) AS current_mrr,
  sum(1 - later.s / now.s) AS expected_churns, sum(monthly_price * (1 - later.s / now.s)) AS mrr_at_risk
FROM known k CROSS JOIN (SELECT unnest([30, 90, 180, 365]) AS h)
JOIN survival now ON now.tier = k.tier AND now.day = tenure JOIN survival later ON later.tier = k.tier AND later.day = tenure + h
WHERE NOT churned GROUP BY ALL
