-- Row count of each billing table.
SELECT 'holders' AS table_name, count(*) AS rows FROM holders
UNION ALL SELECT 'tariffs', count(*) FROM tariffs
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'meter_readings', count(*) FROM meter_readings
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'sync_log', count(*) FROM sync_log
