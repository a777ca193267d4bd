-- Strings longer than their declared maximum length.
SELECT 'holders' AS table_name, 'length:fiscal_id' AS rule, id AS row_id, fiscal_id AS value FROM holders WHERE length(fiscal_id) > 20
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
