-- Net charge and market cost of energy, per month and tariff family.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL),
m AS (SELECT contract_id, strftime(reading_date, '%Y-%m') AS month, SUM(kwh_consumed) AS total FROM u GROUP BY 1, 2),
spot AS (
    SELECT month,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.avg_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN coalesce(TRY_CAST(json_extract_string(body, '$.avg_price') AS DECIMAL(10,6)),
                              TRY_CAST(CAST(json_extract(body, '$.avg_price') AS DOUBLE) AS DECIMAL(10,6)))
           END AS avg_price
    FROM (SELECT DISTINCT month, body FROM spot_quotes)
),
x AS (
    SELECT m.month, m.total AS wide,
           t.code, t.price_per_kwh AS price, t.fixed_monthly AS fee, t.discount_percentage AS pct, h.country, s.avg_price
    FROM m
    JOIN contracts c ON c.id = m.contract_id
    LEFT JOIN holders h ON h.id = c.client_id
    JOIN tariffs t ON t.id = c.tariff_id
    LEFT JOIN spot s ON s.month = m.month
),
y AS (SELECT *, TRY_CAST(coalesce(wide, 0) AS DECIMAL(12,3)) AS kwh, CASE WHEN starts_with(code, 'FIX') THEN 'fixed' WHEN contains(code, 'INDEX') THEN 'indexed' WHEN code = 'FLAT_RATE' THEN 'flat' END AS family FROM x),
n AS (SELECT *, CASE family WHEN 'fixed' THEN TRY_CAST((kwh * price + fee) * CASE WHEN pct > 0 THEN 1 - pct * 0.01 ELSE 1 END AS DECIMAL(28,13))
                         WHEN 'indexed' THEN TRY_CAST((kwh * avg_price + fee) * CASE WHEN kwh > 500 THEN 0.95 ELSE 1 END AS DECIMAL(28,13))
                         WHEN 'flat' THEN CAST(fee AS DECIMAL(28,13)) END AS net FROM y),
a AS (SELECT *, TRY_CAST(net + net * CAST(CASE WHEN country = 'PT' THEN 0.23 WHEN country = 'ES' THEN 0.21 ELSE 0.21 END AS DECIMAL(5,4)) AS DECIMAL(10,2)) AS amount FROM n)
SELECT month, family, COUNT(*) AS contracts, CAST(SUM(kwh) AS DECIMAL(28,3)) AS total_kwh,
       CAST(SUM(net) AS DECIMAL(24,2)) AS charged, CAST(SUM(kwh * avg_price) AS DECIMAL(24,2)) AS energy_cost,
       CAST(SUM(net) - SUM(kwh * avg_price) AS DECIMAL(24,2)) AS margin
FROM a WHERE avg_price IS NOT NULL AND family IS NOT NULL AND price IS NOT NULL AND fee IS NOT NULL AND kwh IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
