-- What late readings change in the bill of each contract-month, priced with and without them.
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
last AS (
    SELECT id, contract_id, billing_period, created_at FROM invoices
    WHERE status IN ('issued', 'paid', 'overdue') AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_id, billing_period ORDER BY created_at DESC, id DESC) = 1
),
late AS (
    SELECT l.id AS invoice_id, l.contract_id, l.billing_period, SUM(r.kwh_consumed) AS late_kwh
    FROM last l JOIN (SELECT DISTINCT * FROM meter_readings) r ON r.contract_id = l.contract_id AND strftime(r.reading_date, '%Y-%m') = l.billing_period
    WHERE r.created_at > l.created_at GROUP BY 1, 2, 3
),
v AS (
    SELECT late.*, m.total AS wide, true AS after FROM late LEFT JOIN m ON m.contract_id = late.contract_id AND m.month = late.billing_period
    UNION ALL
    SELECT late.*, coalesce(m.total, 0) - coalesce(late_kwh, 0), false FROM late LEFT JOIN m ON m.contract_id = late.contract_id AND m.month = late.billing_period
),
x AS (
    SELECT v.invoice_id, v.after, v.wide,
           t.code, t.price_per_kwh AS price, t.fixed_monthly AS fee, t.discount_percentage AS pct, h.country, s.avg_price
    FROM v
    JOIN contracts c ON c.id = v.contract_id
    LEFT JOIN holders h ON h.id = c.client_id
    JOIN tariffs t ON t.id = c.tariff_id
    LEFT JOIN spot s ON s.month = v.billing_period
),
y AS (SELECT *, TRY_CAST(coalesce(wide, 0) AS DECIMAL(12,3)) AS kwh, CASE WHEN starts_with(code, 'FIX') THEN 'fixed' WHEN contains(code, 'INDEX') THEN 'indexed' WHEN code = 'FLAT_RATE' THEN 'flat' END AS family FROM x),
n AS (SELECT *, CASE family WHEN 'fixed' THEN TRY_CAST((kwh * price + fee) * CASE WHEN pct > 0 THEN 1 - pct * 0.01 ELSE 1 END AS DECIMAL(28,13))
                         WHEN 'indexed' THEN TRY_CAST((kwh * avg_price + fee) * CASE WHEN kwh > 500 THEN 0.95 ELSE 1 END AS DECIMAL(28,13))
                         WHEN 'flat' THEN CAST(fee AS DECIMAL(28,13)) END AS net FROM y),
a AS (SELECT *, TRY_CAST(net + net * CAST(CASE WHEN country = 'PT' THEN 0.23 WHEN country = 'ES' THEN 0.21 ELSE 0.21 END AS DECIMAL(5,4)) AS DECIMAL(10,2)) AS amount FROM n),
p AS (SELECT invoice_id, MAX(amount) FILTER (NOT after) AS amount_before, MAX(amount) FILTER (after) AS amount_after
      FROM a WHERE family IS NOT NULL AND price IS NOT NULL AND fee IS NOT NULL AND kwh IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
SELECT late.invoice_id, contract_id, billing_period, CAST(late_kwh AS DECIMAL(22,3)) AS late_kwh, amount_before, amount_after,
       CAST(amount_after - amount_before AS DECIMAL(11,2)) AS correction
FROM late LEFT JOIN p USING (invoice_id)
