-- Every data-quality finding over the billing tables.
SELECT 'holders' AS table_name, 'not_null:fiscal_id' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM holders WHERE fiscal_id IS NULL
UNION
SELECT 'holders' AS table_name, 'not_null:full_name' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM holders WHERE full_name IS NULL
UNION
SELECT 'holders' AS table_name, 'not_null:country' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM holders WHERE country IS NULL
UNION
SELECT 'tariffs' AS table_name, 'not_null:code' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM tariffs WHERE code IS NULL
UNION
SELECT 'tariffs' AS table_name, 'not_null:price_per_kwh' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM tariffs WHERE price_per_kwh IS NULL
UNION
SELECT 'tariffs' AS table_name, 'not_null:fixed_monthly' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM tariffs WHERE fixed_monthly IS NULL
UNION
SELECT 'tariffs' AS table_name, 'not_null:country' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM tariffs WHERE country IS NULL
UNION
SELECT 'tariffs' AS table_name, 'not_null:active' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM tariffs WHERE active IS NULL
UNION
SELECT 'contracts' AS table_name, 'not_null:client_id' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM contracts WHERE client_id IS NULL
UNION
SELECT 'contracts' AS table_name, 'not_null:tariff_id' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM contracts WHERE tariff_id IS NULL
UNION
SELECT 'contracts' AS table_name, 'not_null:cups' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM contracts WHERE cups IS NULL
UNION
SELECT 'contracts' AS table_name, 'not_null:start_date' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM contracts WHERE start_date IS NULL
UNION
SELECT 'contracts' AS table_name, 'not_null:status' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM contracts WHERE status IS NULL
UNION
SELECT 'meter_readings' AS table_name, 'not_null:contract_id' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM meter_readings WHERE contract_id IS NULL
UNION
SELECT 'meter_readings' AS table_name, 'not_null:reading_date' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM meter_readings WHERE reading_date IS NULL
UNION
SELECT 'meter_readings' AS table_name, 'not_null:kwh_consumed' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM meter_readings WHERE kwh_consumed IS NULL
UNION
SELECT 'meter_readings' AS table_name, 'not_null:source' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM meter_readings WHERE source IS NULL
UNION
SELECT 'invoices' AS table_name, 'not_null:contract_id' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM invoices WHERE contract_id IS NULL
UNION
SELECT 'invoices' AS table_name, 'not_null:billing_period' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM invoices WHERE billing_period IS NULL
UNION
SELECT 'invoices' AS table_name, 'not_null:status' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM invoices WHERE status IS NULL
UNION
SELECT 'sync_log' AS table_name, 'not_null:contract_id' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM sync_log WHERE contract_id IS NULL
UNION
SELECT 'sync_log' AS table_name, 'not_null:status' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM sync_log WHERE status IS NULL
UNION
SELECT 'sync_log' AS table_name, 'not_null:created_at' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM sync_log WHERE created_at IS NULL
UNION
SELECT 'sync_log' AS table_name, 'not_null:updated_at' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS value FROM sync_log WHERE updated_at IS NULL
UNION
SELECT 'contracts', 'domain:status', id, status FROM contracts WHERE status NOT IN ('active', 'cancelled', 'pending')
UNION
SELECT 'meter_readings', 'domain:source', id, source FROM meter_readings WHERE source NOT IN ('smart_meter', 'manual', 'estimate')
UNION
SELECT 'invoices', 'domain:status', id, status FROM invoices WHERE status NOT IN ('draft', 'issued', 'paid', 'overdue')
UNION
SELECT 'sync_log', 'domain:status', id, status FROM sync_log WHERE status NOT IN ('pending', 'success', 'failed')
UNION
SELECT 'holders', 'unique:id', id, CAST(id AS VARCHAR) FROM holders WHERE id IN (SELECT id FROM holders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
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
UNION
SELECT 'contracts', 'fk:client_id', id, CAST(client_id AS VARCHAR) FROM contracts WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM holders WHERE id IS NOT NULL)
UNION
SELECT 'contracts', 'fk:tariff_id', id, CAST(tariff_id AS VARCHAR) FROM contracts WHERE tariff_id IS NOT NULL AND tariff_id NOT IN (SELECT id FROM tariffs WHERE id IS NOT NULL)
UNION
SELECT 'meter_readings', 'fk:contract_id', id, CAST(contract_id AS VARCHAR) FROM meter_readings WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT id FROM contracts WHERE id IS NOT NULL)
UNION
SELECT 'invoices', 'fk:contract_id', id, CAST(contract_id AS VARCHAR) FROM invoices WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT id FROM contracts WHERE id IS NOT NULL)
UNION
SELECT 'sync_log', 'fk:contract_id', id, CAST(contract_id AS VARCHAR) FROM sync_log WHERE contract_id IS NOT NULL AND contract_id NOT IN (SELECT id FROM contracts WHERE id IS NOT NULL)
UNION
SELECT 'holders', 'length:fiscal_id', id, fiscal_id FROM holders WHERE length(fiscal_id) > 20
UNION
SELECT 'holders', 'length:full_name', id, full_name FROM holders WHERE length(full_name) > 200
UNION
SELECT 'holders', 'length:email', id, email FROM holders WHERE length(email) > 150
UNION
SELECT 'holders', 'length:country', id, country FROM holders WHERE length(country) > 2
UNION
SELECT 'tariffs', 'length:code', id, code FROM tariffs WHERE length(code) > 20
UNION
SELECT 'tariffs', 'length:description', id, description FROM tariffs WHERE length(description) > 200
UNION
SELECT 'tariffs', 'length:country', id, country FROM tariffs WHERE length(country) > 2
UNION
SELECT 'contracts', 'length:cups', id, cups FROM contracts WHERE length(cups) > 25
UNION
SELECT 'contracts', 'length:status', id, status FROM contracts WHERE length(status) > 20
UNION
SELECT 'meter_readings', 'length:source', id, source FROM meter_readings WHERE length(source) > 20
UNION
SELECT 'invoices', 'length:billing_period', id, billing_period FROM invoices WHERE length(billing_period) > 7
UNION
SELECT 'invoices', 'length:status', id, status FROM invoices WHERE length(status) > 20
UNION
SELECT 'sync_log', 'length:status', id, status FROM sync_log WHERE length(status) > 20
UNION
SELECT 'sync_log', 'length:erse_external_id', id, erse_external_id FROM sync_log WHERE length(erse_external_id) > 50
