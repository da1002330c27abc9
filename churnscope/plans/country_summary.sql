-- Customers and LTV per stored country with the ISO-3 code.
WITH g AS (SELECT country, count(*) AS customers, CAST(coalesce(sum(ltv), 0) AS DECIMAL(22,2)) AS total_ltv
           FROM customers WHERE country IS NOT NULL GROUP BY country)
SELECT country,
       CASE country WHEN 'US' THEN 'USA' WHEN 'IN' THEN 'IND' WHEN 'UK' THEN 'GBR' WHEN 'AU' THEN 'AUS'
                    WHEN 'SG' THEN 'SGP' WHEN 'KR' THEN 'KOR' WHEN 'CN' THEN 'CHN' WHEN 'MX' THEN 'MEX'
                    WHEN 'BR' THEN 'BRA' WHEN 'CA' THEN 'CAN' WHEN 'TW' THEN 'TWN' WHEN 'VN' THEN 'VNM' END AS iso3,
       customers, total_ltv, CAST(round_even(total_ltv / CAST(customers AS DECIMAL(18,0)), 0) AS BIGINT) AS avg_ltv
FROM g
