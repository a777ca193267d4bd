-- kWh used in 2026 per active contract, largest first.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL AND reading_date >= DATE '2026-01-01' AND reading_date < DATE '2027-01-01'),
p AS (SELECT contract_id, SUM(kwh_consumed) AS total FROM u GROUP BY 1)
SELECT c.id AS contract_id, h.full_name, t.code, CAST(p.total AS DECIMAL(22,3)) AS total_kwh
FROM contracts c JOIN holders h ON h.id = c.client_id JOIN tariffs t ON t.id = c.tariff_id
LEFT JOIN p ON p.contract_id = c.id
WHERE c.status = 'active'
ORDER BY total_kwh DESC NULLS LAST, contract_id
