-- MRR of the subscriptions covering each month's last day, by a plain range join over the calendar.
WITH cal AS (
    SELECT CAST(generate_series AS DATE) AS month
    FROM generate_series((SELECT CAST(date_trunc('month', min(start_date)) AS DATE) FROM subscriptions),
                         DATE '2024-02-01', INTERVAL 1 MONTH)),
m AS (
    SELECT cal.month, CAST(coalesce(sum(s.mrr), 0) AS DECIMAL(22,2)) AS mrr
    FROM cal LEFT JOIN subscriptions s
      ON s.start_date <= last_day(cal.month) AND (s.end_date IS NULL OR s.end_date > last_day(cal.month))
    GROUP BY cal.month),
w AS (SELECT month, mrr, lag(mrr) OVER (ORDER BY month) AS prev_mrr FROM m)
SELECT month, mrr, prev_mrr, CAST(mrr - prev_mrr AS DECIMAL(22,2)) AS mrr_change,
       CASE WHEN prev_mrr <> 0 THEN CAST((mrr - prev_mrr) * 100 / prev_mrr AS DOUBLE) END AS mrr_change_pct
FROM w ORDER BY month
