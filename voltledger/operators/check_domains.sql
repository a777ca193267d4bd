-- Statuses and sources outside their allowed lists.
SELECT 'contracts' AS table_name, 'domain:status' AS rule, id AS row_id, status AS value FROM contracts WHERE status NOT IN ('active', 'cancelled', 'pending')
UNION
SELECT 'meter_readings', 'domain:source', id, source FROM meter_readings WHERE source NOT IN ('smart_meter', 'manual', 'estimate')
UNION
SELECT 'invoices', 'domain:status', id, status FROM invoices WHERE status NOT IN ('draft', 'issued', 'paid', 'overdue')
UNION
SELECT 'sync_log', 'domain:status', id, status FROM sync_log WHERE status NOT IN ('pending', 'success', 'failed')
