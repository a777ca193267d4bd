-- Rows whose key value another row holds too.
SELECT 'holders' AS table_name, 'unique:id' AS rule, id AS row_id, CAST(id AS VARCHAR) AS value FROM holders WHERE id IN (SELECT id FROM holders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION
SELECT 'holders', 'unique:fiscal_id', id, CAST(fiscal_id AS VARCHAR) FROM holders WHERE fiscal_id IN (SELECT fiscal_id FROM holders WHERE fiscal_id IS NOT NULL GROUP BY fiscal_id HAVING count(*) > 1)
UNION
SELECT 'tariffs', 'unique:id', id, CAST(id AS VARCHAR) FROM tariffs WHERE id IN (SELECT id FROM tariffs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION
SELECT 'tariffs', 'unique:code', id, CAST(code AS VARCHAR) FROM tariffs WHERE code IN (SELECT code FROM tariffs WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)
UNION
SELECT 'contracts', 'unique:id', id, CAST(id AS VARCHAR) FROM contracts WHERE id IN (SELECT id FROM contracts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION
SELECT 'meter_readings', 'unique:id', id, CAST(id AS VARCHAR) FROM meter_readings WHERE id IN (SELECT id FROM meter_readings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION
SELECT 'invoices', 'unique:id', id, CAST(id AS VARCHAR) FROM invoices WHERE id IN (SELECT id FROM invoices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION
SELECT 'invoices', 'unique:contract_id,billing_period', i.id, CAST(i.contract_id AS VARCHAR) || '|' || i.billing_period FROM invoices i JOIN (SELECT contract_id, billing_period FROM invoices WHERE contract_id IS NOT NULL AND billing_period IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) d ON d.contract_id = i.contract_id AND d.billing_period = i.billing_period
