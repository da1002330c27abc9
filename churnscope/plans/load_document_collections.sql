-- Rows read, copies dropped and rows written per document collection.
SELECT 'customer_docs' AS collection, count(*) AS rows_read, count(*) - count(DISTINCT customer_id) AS copies_dropped,
       count(DISTINCT customer_id) AS rows_written FROM customer_docs
UNION ALL
SELECT 'sessions', count(*), count(*) - count(DISTINCT session_id), count(DISTINCT session_id) FROM sessions
UNION ALL
SELECT 'product_events', count(*), count(*) - count(DISTINCT event_id), count(DISTINCT event_id) FROM product_events
