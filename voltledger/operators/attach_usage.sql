-- Active contracts with monthly usage over the six months before 2026-03-15 12:00.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL AND CAST(reading_date AS TIMESTAMP) >= TIMESTAMP '2025-09-15 12:00:00'),
m AS (SELECT contract_id, strftime(reading_date, '%Y-%m') AS month, SUM(kwh_consumed) AS total FROM u GROUP BY 1, 2)
SELECT c.id AS contract_id, m.month, CAST(m.total AS DECIMAL(22,3)) AS total_kwh
FROM contracts c LEFT JOIN m ON m.contract_id = c.id
WHERE c.status = 'active'
