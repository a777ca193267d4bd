-- Ids after the largest invoice id, in request arrival order.
SELECT request_id, (SELECT max(id) FROM invoices) + row_number() OVER (ORDER BY requested_at, request_id) AS new_id
FROM invoice_requests
