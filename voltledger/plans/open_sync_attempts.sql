-- Pending attempt rows for eligible requests, run at 2026-03-15 00:00 UTC.
WITH parsed AS (
    SELECT request_id, requested_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.contract_id') IN ('UBIGINT', 'BIGINT')
                     AND TRY_CAST(json_extract_string(body, '$.contract_id') AS BIGINT) <> 0
                THEN TRY_CAST(json_extract_string(body, '$.contract_id') AS BIGINT) END AS contract_id
    FROM sync_requests
),
validated AS (
    SELECT p.request_id, p.requested_at, p.contract_id,
           CAST(CASE WHEN p.contract_id IS NULL THEN 400 WHEN c.id IS NULL THEN 404
                     WHEN h.country IS DISTINCT FROM 'PT' THEN 422 ELSE 200 END AS INTEGER) AS http_status
    FROM parsed p LEFT JOIN contracts c ON c.id = p.contract_id LEFT JOIN holders h ON h.id = c.client_id
),
opened AS (
    SELECT (SELECT max(id) FROM sync_log) + row_number() OVER (ORDER BY requested_at, request_id) AS id,
           contract_id, request_id
    FROM validated WHERE http_status = 200
)
SELECT id, contract_id, request_id, 0 AS version, 'pending' AS status, CAST(NULL AS VARCHAR) AS erse_external_id,
       CAST(NULL AS INTEGER) AS response_status, CAST(NULL AS VARCHAR) AS response_payload,
       TIMESTAMP '2026-03-15 00:00:00' AS created_at, TIMESTAMP '2026-03-15 00:00:00' AS updated_at
FROM opened
