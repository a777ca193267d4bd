-- Holders with contracts, none ever invoiced.
WITH inv AS (SELECT DISTINCT contract_id FROM invoices)
SELECT h.id AS client_id, h.full_name, h.fiscal_id, count(*) AS contract_count
FROM holders h JOIN contracts c ON c.client_id = h.id LEFT JOIN inv ON inv.contract_id = c.id
GROUP BY h.id, h.full_name, h.fiscal_id
HAVING count(inv.contract_id) = 0
