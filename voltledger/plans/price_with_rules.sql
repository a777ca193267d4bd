-- Active contracts priced by time-of-use, fixed, indexed and flat rules, first match.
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
),
x AS (SELECT c.id AS contract_id, t.code, t.price_per_kwh AS price, t.fixed_monthly AS fee, t.discount_percentage AS pct,
             CAST(coalesce(p.total, 0) AS DECIMAL(24,3)) AS kwh, s.avg_price
      FROM contracts c JOIN tariffs t ON t.id = c.tariff_id
      LEFT JOIN p ON p.contract_id = c.id LEFT JOIN spot s ON s.month = '2026-02'
      WHERE c.status = 'active'),
r AS (SELECT *, CASE WHEN starts_with(code, 'TOU') THEN 'time_of_use' WHEN starts_with(code, 'FIX') THEN 'fixed'
                     WHEN contains(code, 'INDEX') THEN 'indexed' WHEN code = 'FLAT_RATE' THEN 'flat' END AS rule FROM x)
SELECT contract_id, rule,
       CASE rule WHEN 'time_of_use' THEN CAST(kwh * price + fee AS DECIMAL(38,9))
                 WHEN 'fixed' THEN CAST((kwh * price + fee) * CASE WHEN pct > 0 THEN 1 - pct * 0.01 ELSE 1 END AS DECIMAL(38,9))
                 WHEN 'indexed' THEN CAST((kwh * avg_price + fee) * CASE WHEN kwh > 500 THEN 0.95 ELSE 1 END AS DECIMAL(38,9))
                 WHEN 'flat' THEN CAST(fee AS DECIMAL(38,9)) END AS net_amount
FROM r
