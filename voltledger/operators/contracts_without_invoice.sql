-- Per contract: no invoice for 2026-02, and no invoice ever.
SELECT c.id AS contract_id,
       NOT EXISTS (SELECT 1 FROM invoices i WHERE i.contract_id = c.id AND i.billing_period = '2026-02') AS no_invoice_in_period,
       NOT EXISTS (SELECT 1 FROM invoices i WHERE i.contract_id = c.id) AS no_invoice_ever
FROM contracts c
