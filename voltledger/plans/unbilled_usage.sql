-- kWh read in months without an invoice, per period and holder country.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings
           WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL),
m AS (SELECT contract_id, strftime(reading_date, '%Y-%m') AS billing_period, SUM(kwh_consumed) AS total FROM u GROUP BY 1, 2)
SELECT m.billing_period, h.country, count(*) AS contracts, CAST(sum(m.total) AS DECIMAL(22,3)) AS total_kwh
FROM m LEFT JOIN contracts c ON c.id = m.contract_id LEFT JOIN holders h ON h.id = c.client_id
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.contract_id = m.contract_id AND i.billing_period = m.billing_period)
GROUP BY 1, 2
