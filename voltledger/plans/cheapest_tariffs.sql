-- The tariff that would have cost each active contract least over twelve months.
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
k AS (
    SELECT c.id AS contract_id, c.tariff_id, t.id AS candidate, h.country, t.code, t.price_per_kwh AS price, t.fixed_monthly AS fee, t.discount_percentage AS pct
    FROM contracts c LEFT JOIN holders h ON h.id = c.client_id
    JOIN tariffs t ON t.id = c.tariff_id OR (t.active AND t.country = h.country AND coalesce(t.discount_percentage, 0) < 100)
    WHERE c.status = 'active' AND t.price_per_kwh IS NOT NULL AND t.fixed_monthly IS NOT NULL
      AND (starts_with(t.code, 'FIX') OR contains(t.code, 'INDEX') OR t.code = 'FLAT_RATE')
),
w AS (SELECT m.contract_id, CAST(m.total AS DECIMAL(15,3)) AS kwh, s.avg_price FROM m JOIN spot s USING (month)
      WHERE s.avg_price IS NOT NULL AND month BETWEEN '2025-03' AND '2026-02'),
n AS (SELECT k.*, CASE WHEN starts_with(code, 'FIX') THEN CAST((kwh * price + fee) * CASE WHEN pct > 0 THEN 1 - pct * 0.01 ELSE 1 END AS DECIMAL(28,13))
                       WHEN contains(code, 'INDEX') THEN CAST((kwh * avg_price + fee) * CASE WHEN kwh > 500 THEN 0.95 ELSE 1 END AS DECIMAL(28,13))
                       ELSE CAST(fee AS DECIMAL(28,13)) END AS net FROM k JOIN w USING (contract_id)),
c AS (SELECT contract_id, tariff_id, candidate, SUM(CAST(net * CAST(CASE WHEN country = 'PT' THEN 1.23 ELSE 1.21 END AS DECIMAL(6,4)) AS DECIMAL(20,2))) AS cost
      FROM n GROUP BY 1, 2, 3),
b AS (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY cost, candidate <> tariff_id, candidate) AS place FROM c)
SELECT a.id AS contract_id, a.tariff_id, CAST(o.cost AS DECIMAL(24,2)) AS current_cost, b.candidate AS best_tariff_id, CAST(b.cost AS DECIMAL(24,2)) AS best_cost,
       CAST(o.cost - b.cost AS DECIMAL(25,2)) AS saving
FROM contracts a SEMI JOIN w ON w.contract_id = a.id LEFT JOIN b ON b.contract_id = a.id AND b.place = 1
LEFT JOIN c o ON o.contract_id = a.id AND o.candidate = a.tariff_id
WHERE a.status = 'active'
