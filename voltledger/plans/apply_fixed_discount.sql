-- Fixed-tariff amounts with the promotion and the percentage discount, 2026-02.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL AND reading_date >= DATE '2026-02-01' AND reading_date < DATE '2026-03-01'),
p AS (SELECT contract_id, CAST(SUM(kwh_consumed) AS DECIMAL(24,3)) AS total FROM u GROUP BY 1),
g AS (SELECT c.id AS contract_id, t.code, t.discount_percentage AS pct,
             p.total * t.price_per_kwh + t.fixed_monthly AS gross
      FROM contracts c JOIN tariffs t ON t.id = c.tariff_id JOIN p ON p.contract_id = c.id
      WHERE contains(t.code, 'FIX'))
SELECT contract_id, CAST(gross AS DECIMAL(38,9)) AS gross_amount,
       CAST(CASE WHEN code = 'FIX_PROMO' THEN gross * 0.9 ELSE gross END AS DECIMAL(38,9)) AS legacy_amount,
       CAST(CASE WHEN pct > 0 THEN gross * (1 - pct * 0.01) ELSE gross END AS DECIMAL(38,9)) AS strategy_amount
FROM g
