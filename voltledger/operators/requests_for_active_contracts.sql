-- Billing requests flagged when their contract exists and is active.
SELECT r.request_id, r.contract_id,
       EXISTS (SELECT 1 FROM contracts c WHERE c.id = r.contract_id AND c.status = 'active') AS active
FROM invoice_requests r
