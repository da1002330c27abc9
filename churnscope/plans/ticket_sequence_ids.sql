-- Consecutive keys over tickets in creation order, then ticket id.
SELECT ticket_id, row_number() OVER (ORDER BY created_at, ticket_id) AS seq FROM support_tickets
