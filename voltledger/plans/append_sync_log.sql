-- Pending and final log rows of one registration run.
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
),
ans AS (SELECT DISTINCT ON (request_id, attempt) request_id, attempt, response_status, body, error FROM sync_responses
        ORDER BY request_id, attempt)
SELECT id, 0 AS version, request_id, 'pending' AS status, CAST(NULL AS VARCHAR) AS erse_external_id,
       CAST(NULL AS INTEGER) AS response_status, CAST(NULL AS VARCHAR) AS response_payload
FROM opened
UNION ALL
SELECT o.id, 1, o.request_id, CASE WHEN a.response_status IN (201, 409) THEN 'success' ELSE 'failed' END,
       CASE WHEN a.response_status = 201 AND json_valid(a.body) AND json_type(a.body) = 'OBJECT' AND json_type(a.body, '$.erse_id') = 'VARCHAR' THEN json_extract_string(a.body, '$.erse_id')
                WHEN a.response_status = 409 AND json_valid(a.body) AND json_type(a.body) = 'OBJECT' AND json_type(a.body, '$.existing_id') = 'VARCHAR' THEN json_extract_string(a.body, '$.existing_id') END, a.response_status,
       CASE WHEN a.response_status IS NULL THEN json_object('exception', a.error)
                WHEN json_valid(a.body) AND json_type(a.body) IN ('OBJECT', 'ARRAY') THEN a.body
                ELSE json_object('raw_response', a.body) END
FROM opened o LEFT JOIN ans a ON a.request_id = o.request_id AND a.attempt = 1
