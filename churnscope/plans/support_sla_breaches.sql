-- Breached and overdue tickets per month and category, against a target per severity.
WITH targets(severity, allowed) AS (
    VALUES ('critical', INTERVAL 4 HOUR), ('high', INTERVAL 24 HOUR), ('medium', INTERVAL 72 HOUR), ('low', INTERVAL 168 HOUR)),
t AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, lower(trim(category, ' ')) AS category, allowed,
           created_at + allowed < resolved_at AS breached,
           resolved_at IS NULL AND created_at + allowed < TIMESTAMP '2024-03-01' AS overdue
    FROM support_tickets s LEFT JOIN targets g ON lower(trim(s.severity, ' ')) = g.severity)
SELECT month, category, count(*) AS tickets, count(allowed) AS targeted, count(*) FILTER (breached) AS breached,
       count(*) FILTER (overdue) AS open_overdue,
       100.0::DOUBLE * (count(*) FILTER (breached) + count(*) FILTER (overdue)) / nullif(count(allowed), 0) AS breach_pct
FROM t GROUP BY month, category
