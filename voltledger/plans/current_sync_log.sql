-- Each registration attempt's latest state.
WITH states AS (
    SELECT DISTINCT ON (id) id, contract_id, request_id, status, erse_external_id, response_status, response_payload,
           created_at, updated_at
    FROM sync_log ORDER BY id, version DESC
)
SELECT id, contract_id, request_id, status, erse_external_id, response_status, response_payload,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at
FROM states
