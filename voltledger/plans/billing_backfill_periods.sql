-- Active contracts billed for each month 2024-10 to 2026-02 with readings and no invoice.
WITH u AS (SELECT DISTINCT id, contract_id, reading_date, kwh_consumed FROM meter_readings WHERE reading_date IS NOT NULL AND kwh_consumed IS NOT NULL),
req AS (SELECT DISTINCT u.contract_id, strftime(u.reading_date, '%Y-%m') AS billing_period
    FROM u JOIN contracts c ON c.id = u.contract_id AND c.status = 'active'
    WHERE u.reading_date >= DATE '2024-10-01' AND u.reading_date < DATE '2026-03-01'
      AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.contract_id = u.contract_id
                      AND i.billing_period = strftime(u.reading_date, '%Y-%m'))),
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
    SELECT r.contract_id, r.billing_period, (r.billing_period IS NOT NULL AND length(r.billing_period) = 7 AND regexp_full_match(r.billing_period, '[0-9]{4}-(0[1-9]|1[0-2])')) AS valid,
           c.id IS NOT NULL AS found, c.status, EXISTS (SELECT 1 FROM invoices i WHERE i.contract_id = r.contract_id AND i.billing_period = r.billing_period) AS invoiced, m.total AS wide,
           t.id IS NOT NULL AS has_tariff, t.code, t.price_per_kwh AS price, t.fixed_monthly AS fee,
           t.discount_percentage AS pct, h.country, s.avg_price
    FROM (SELECT DISTINCT contract_id, billing_period FROM req) r
    LEFT JOIN contracts c ON c.id = r.contract_id
    LEFT JOIN holders h ON h.id = c.client_id
    LEFT JOIN m ON m.contract_id = r.contract_id AND m.month = r.billing_period
    LEFT JOIN tariffs t ON t.id = c.tariff_id
    LEFT JOIN spot s ON s.month = r.billing_period
),
y AS (SELECT *, TRY_CAST(coalesce(wide, 0) AS DECIMAL(12,3)) AS kwh, CASE WHEN starts_with(code, 'FIX') THEN 'fixed' WHEN contains(code, 'INDEX') THEN 'indexed' WHEN code = 'FLAT_RATE' THEN 'flat' END AS family FROM x),
n AS (SELECT *, CASE family WHEN 'fixed' THEN TRY_CAST((kwh * price + fee) * CASE WHEN pct > 0 THEN 1 - pct * 0.01 ELSE 1 END AS DECIMAL(28,13))
                         WHEN 'indexed' THEN TRY_CAST((kwh * avg_price + fee) * CASE WHEN kwh > 500 THEN 0.95 ELSE 1 END AS DECIMAL(28,13))
                         WHEN 'flat' THEN CAST(fee AS DECIMAL(28,13)) END AS net FROM y),
a AS (SELECT *, TRY_CAST(net + net * CAST(CASE WHEN country = 'PT' THEN 0.23 WHEN country = 'ES' THEN 0.21 ELSE 0.21 END AS DECIMAL(5,4)) AS DECIMAL(10,2)) AS amount FROM n),
z AS (SELECT *, CASE WHEN NOT valid THEN 'INVALID_PERIOD'
               WHEN status IS DISTINCT FROM 'active' THEN 'CONTRACT_UNAVAILABLE'
               WHEN invoiced THEN 'ALREADY_INVOICED'
               WHEN NOT has_tariff OR price IS NULL OR fee IS NULL THEN 'TARIFF_NOT_CONFIGURED'
               WHEN family IS NULL THEN 'UNKNOWN_TARIFF'
               WHEN family = 'indexed' AND avg_price IS NULL THEN 'NO_SPOT_PRICE'
               WHEN kwh IS NULL OR amount IS NULL THEN 'AMOUNT_OVERFLOW'
               END AS reason FROM a),
res AS (
    SELECT contract_id, billing_period,
           CASE WHEN reason IS NULL THEN kwh END AS total_kwh,
           CASE WHEN reason IS NULL THEN amount END AS total_amount,
           CASE WHEN reason IS NULL THEN 'draft' END AS status,
           CAST(CASE reason WHEN 'CONTRACT_UNAVAILABLE' THEN 50001 WHEN 'ALREADY_INVOICED' THEN 50002
                            WHEN 'NO_READINGS' THEN 50003 WHEN 'TARIFF_NOT_CONFIGURED' THEN 50004
                            WHEN 'NEGATIVE_CONSUMPTION' THEN 50005 END AS INTEGER) AS reject_code,
           reason AS reject_reason
    FROM z
)
SELECT contract_id, billing_period, total_kwh, total_amount, status, reject_code, reject_reason FROM res
