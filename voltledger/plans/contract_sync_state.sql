-- Each contract's registration state from its latest attempt.
WITH states AS (
    SELECT DISTINCT ON (id) id, contract_id, request_id, status, erse_external_id, response_status, response_payload,
           created_at, updated_at
    FROM sync_log ORDER BY id, version DESC
),
latest AS (SELECT DISTINCT ON (contract_id) * FROM states ORDER BY contract_id, created_at DESC, id DESC)
SELECT contract_id, id AS attempt_id, status, erse_external_id, timezone('UTC', updated_at) AS updated_at FROM latest
