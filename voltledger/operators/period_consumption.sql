-- kWh per contract in 2026-02, each distinct reading once.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL AND reading_date >= DATE '2026-02-01' AND reading_date < DATE '2026-03-01')
SELECT contract_id, CAST(SUM(kwh_consumed) AS DECIMAL(22,3)) AS total_kwh FROM u GROUP BY contract_id
