-- Active contracts lacking an invoice for 2026-02, the month before 2026-03-15.
SELECT c.id AS contract_id, '2026-02' AS billing_period FROM contracts c WHERE c.status = 'active' AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.contract_id = c.id AND i.billing_period = '2026-02')
