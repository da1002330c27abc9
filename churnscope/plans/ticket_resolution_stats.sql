-- Ticket volume, open tickets and resolution hours per category and severity.
WITH t AS (
    SELECT category, severity, resolved_at,
           CASE WHEN resolved_at >= created_at THEN epoch_us(resolved_at) - epoch_us(created_at) END AS us
    FROM support_tickets)
SELECT category, severity, count(*) AS tickets, count(CASE WHEN resolved_at IS NULL THEN 1 END) AS open_tickets,
       count(us) AS resolved, avg(us) / 3600000000.0 AS mean_hours,
       quantile_cont(us, 0.5) / 3600000000.0 AS median_hours
FROM t GROUP BY category, severity
