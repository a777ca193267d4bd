-- Per country ES and PT: active contracts and mean kWh per contract-month over six months.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL AND CAST(reading_date AS TIMESTAMP) >= TIMESTAMP '2026-03-15 12:00:00' - INTERVAL 6 MONTH),
m AS (SELECT contract_id, strftime(reading_date, '%Y-%m') AS month, SUM(kwh_consumed) AS total FROM u GROUP BY 1, 2),
ac AS (SELECT c.id, h.country FROM contracts c JOIN holders h ON h.id = c.client_id
       WHERE c.status = 'active' AND h.country IN ('ES', 'PT'))
SELECT ac.country, count(DISTINCT ac.id) AS total_active_contracts, CAST(avg(m.total) AS DOUBLE) AS avg_monthly_consumption
FROM ac LEFT JOIN m ON m.contract_id = ac.id
GROUP BY ac.country
