-- Share of accounts active in each tenure month that used each feature.
WITH s AS (SELECT DISTINCT session_id, customer_id, session_start, feature_used FROM sessions WHERE customer_id IS NOT NULL),
j AS (
    SELECT s.customer_id, s.feature_used,
           CAST(date_diff('month', date_trunc('month', c.signup_date), date_trunc('month', s.session_start)) AS INTEGER)
               AS months_since
    FROM s JOIN customers c ON c.customer_id = s.customer_id),
a AS (SELECT months_since, count(DISTINCT customer_id) AS active FROM j WHERE months_since >= 0 GROUP BY 1),
f AS (SELECT months_since, feature_used, count(DISTINCT customer_id) AS adopters FROM j
      WHERE months_since >= 0 AND feature_used IS NOT NULL GROUP BY 1, 2)
SELECT f.months_since, f.feature_used, f.adopters, a.active, f.adopters / a.active AS share
FROM f JOIN a USING (months_since)
