-- kWh per contract and calendar month, each distinct reading once.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL)
SELECT contract_id, strftime(reading_date, '%Y-%m') AS month, CAST(SUM(kwh_consumed) AS DECIMAL(22,3)) AS total_kwh
FROM u GROUP BY 1, 2
