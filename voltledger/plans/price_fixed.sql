-- Energy times price plus fee for contracts with usage in 2026-02.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL AND reading_date >= DATE '2026-02-01' AND reading_date < DATE '2026-03-01'),
p AS (SELECT contract_id, CAST(SUM(kwh_consumed) AS DECIMAL(24,3)) AS total FROM u GROUP BY 1)
SELECT c.id AS contract_id, CAST(p.total AS DECIMAL(22,3)) AS total_kwh,
       CAST(p.total * t.price_per_kwh + t.fixed_monthly AS DECIMAL(38,9)) AS net_amount
FROM contracts c JOIN tariffs t ON t.id = c.tariff_id JOIN p ON p.contract_id = c.id
