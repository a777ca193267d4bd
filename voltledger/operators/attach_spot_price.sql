-- Monthly usage with the month's spot price.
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
)
SELECT m.contract_id, m.month, CAST(m.total AS DECIMAL(22,3)) AS total_kwh, spot.avg_price
FROM m LEFT JOIN spot ON spot.month = m.month
