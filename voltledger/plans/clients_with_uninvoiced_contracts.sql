-- Per client name and fiscal id, the number of contracts never invoiced.
SELECT h.full_name, h.fiscal_id, count(*) AS contract_count
FROM contracts c JOIN holders h ON h.id = c.client_id
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.contract_id = c.id)
GROUP BY h.full_name, h.fiscal_id
