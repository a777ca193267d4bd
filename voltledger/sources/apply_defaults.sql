-- New invoice rows from billing requests with omitted columns defaulted.
SELECT request_id, contract_id, billing_period, CAST(NULL AS DECIMAL(12,3)) AS total_kwh, 'draft' AS status,
       TIMESTAMP '2026-03-15 12:00:00' AS created_at
FROM invoice_requests
