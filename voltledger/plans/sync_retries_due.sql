-- Contracts whose latest attempt met an outage or is pending, five minutes on.
WITH states AS (
    SELECT DISTINCT ON (id) id, contract_id, request_id, status, erse_external_id, response_status, response_payload,
           created_at, updated_at
    FROM sync_log ORDER BY id, version DESC
),
latest AS (SELECT DISTINCT ON (contract_id) * FROM states ORDER BY contract_id, created_at DESC, id DESC)
SELECT contract_id, id AS attempt_id,
       CASE WHEN status = 'failed' AND (response_status >= 500 OR response_status IS NULL) THEN 'outage' ELSE 'pending' END AS reason,
       timezone('UTC', updated_at) AS updated_at
FROM latest
WHERE ((status = 'failed' AND (response_status >= 500 OR response_status IS NULL)) OR status = 'pending')
  AND updated_at + INTERVAL 5 MINUTE <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
