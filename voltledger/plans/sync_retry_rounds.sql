-- Rounds of delivery with retries: attempts and final state per request.
WITH RECURSIVE parsed AS (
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
ans AS (SELECT DISTINCT ON (request_id, attempt) request_id, attempt, response_status, body, error FROM sync_responses
        ORDER BY request_id, attempt),
rounds AS (
    SELECT v.request_id, 1 AS k, a.request_id IS NOT NULL AS answered, a.response_status AS s, a.body
    FROM validated v LEFT JOIN ans a ON a.request_id = v.request_id AND a.attempt = 1
    WHERE v.http_status = 200
    UNION ALL
    SELECT r.request_id, r.k + 1, a.request_id IS NOT NULL, a.response_status, a.body
    FROM rounds r LEFT JOIN ans a ON a.request_id = r.request_id AND a.attempt = r.k + 1
    WHERE r.answered AND NOT coalesce(r.s IN (201, 409), false) AND coalesce(r.s >= 500, true)
)
SELECT request_id, CAST(k AS INTEGER) AS attempts,
       CASE WHEN answered AND s IN (201, 409) THEN 'success' ELSE 'failed' END AS sync_status,
       CASE WHEN answered THEN CASE WHEN s = 201 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.erse_id') = 'VARCHAR' THEN json_extract_string(body, '$.erse_id')
                WHEN s = 409 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.existing_id') = 'VARCHAR' THEN json_extract_string(body, '$.existing_id') END END AS erse_external_id
FROM rounds
WHERE NOT (answered AND NOT coalesce(s IN (201, 409), false) AND coalesce(s >= 500, true))
