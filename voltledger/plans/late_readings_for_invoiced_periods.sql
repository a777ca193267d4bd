-- Readings that arrived after their month's invoice was created.
SELECT DISTINCT r.id AS reading_id, i.id AS invoice_id, r.contract_id, i.billing_period, r.kwh_consumed
FROM meter_readings r
JOIN invoices i ON i.contract_id = r.contract_id AND i.billing_period = strftime(r.reading_date, '%Y-%m')
WHERE r.created_at > i.created_at
