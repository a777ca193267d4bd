-- References to rows that do not exist.
SELECT 'contracts' AS table_name, 'fk:client_id' AS rule, id AS row_id, CAST(client_id AS VARCHAR) AS value FROM contracts WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM holders WHERE id IS NOT NULL)
UNION
SELECT 'contracts', 'fk:tariff_id', id, CAST(tariff_id AS VARCHAR) FROM contracts WHERE tariff_id IS NOT NULL AND tariff_id NOT IN (SELECT id FROM tariffs WHERE id IS NOT NULL)
UNION
SELECT 'meter_readings', 'fk:contract_id', id, CAST(contract_id AS VARCHAR) FROM meter_readings WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT id FROM contracts WHERE id IS NOT NULL)
UNION
SELECT 'invoices', 'fk:contract_id', id, CAST(contract_id AS VARCHAR) FROM invoices WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT id FROM contracts WHERE id IS NOT NULL)
UNION
SELECT 'sync_log', 'fk:contract_id', id, CAST(contract_id AS VARCHAR) FROM sync_log WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT id FROM contracts WHERE id IS NOT NULL)
