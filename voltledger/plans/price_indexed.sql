-- Spot-indexed amounts for 2026-02 with the volume discount above 500 kWh.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL AND reading_date >= DATE '2026-02-01' AND reading_date < DATE '2026-03-01'),
p AS (SELECT contract_id, CAST(SUM(kwh_consumed) AS DECIMAL(24,3)) AS total FROM u GROUP BY 1),
spot AS (
    SELECT month,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.avg_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN coalesce(TRY_CAST(json_extract_string(body, '$.avg_price') AS DECIMAL(10,6)),
                              TRY_CAST(CAST(json_extract(body, '$.avg_price') AS DOUBLE) AS DECIMAL(10,6)))
           END AS avg_price
    FROM (SELECT DISTINCT month, body FROM spot_quotes)
)
SELECT c.id AS contract_id, CAST(p.total AS DECIMAL(22,3)) AS total_kwh, s.avg_price,
       CAST((p.total * s.avg_price + t.fixed_monthly) * CASE WHEN p.total > 500 THEN 0.95 ELSE 1 END AS DECIMAL(38,9)) AS net_amount
FROM contracts c JOIN tariffs t ON t.id = c.tariff_id JOIN p ON p.contract_id = c.id
LEFT JOIN spot s ON s.month = '2026-02'
WHERE contains(t.code, 'INDEX')
