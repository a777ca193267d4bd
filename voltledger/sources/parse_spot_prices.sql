-- Monthly spot price from stored market answers.
WITH spot AS (
    SELECT month,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.avg_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN coalesce(TRY_CAST(json_extract_string(body, '$.avg_price') AS DECIMAL(10,6)),
                              TRY_CAST(CAST(json_extract(body, '$.avg_price') AS DOUBLE) AS DECIMAL(10,6)))
           END AS avg_price
    FROM (SELECT DISTINCT month, body FROM spot_quotes)
)
SELECT month, avg_price FROM spot
