-- At most one registration request per contract.
WITH parsed AS (
    SELECT request_id, requested_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.contract_id') IN ('UBIGINT', 'BIGINT')
                     AND TRY_CAST(json_extract_string(body, '$.contract_id') AS BIGINT) <> 0
                THEN TRY_CAST(json_extract_string(body, '$.contract_id') AS BIGINT) END AS contract_id
    FROM sync_requests
),
states AS (
    SELECT DISTINCT ON (id) id, contract_id, request_id, status, erse_external_id, response_status, response_payload,
           created_at, updated_at
    FROM sync_log ORDER BY id, version DESC
),
firsts AS (SELECT DISTINCT ON (contract_id) request_id, contract_id FROM parsed WHERE contract_id IS NOT NULL
           ORDER BY contract_id, requested_at, request_id)
SELECT f.request_id, f.contract_id FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM states s WHERE s.contract_id = f.contract_id AND s.status = 'pending' AND s.request_id <> f.request_id)
UNION ALL
SELECT request_id, contract_id FROM parsed WHERE contract_id IS NULL
