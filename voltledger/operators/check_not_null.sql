-- Nulls in required columns.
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
