-- Active Portuguese contracts not yet registered.
WITH states AS (
    SELECT DISTINCT ON (id) id, contract_id, request_id, status, erse_external_id, response_status, response_payload,
           created_at, updated_at
    FROM sync_log ORDER BY id, version DESC
),
latest AS (SELECT DISTINCT ON (contract_id) * FROM states ORDER BY contract_id, created_at DESC, id DESC)
SELECT c.id AS contract_id, l.status AS last_status
FROM contracts c JOIN holders h ON h.id = c.client_id AND h.country = 'PT'
LEFT JOIN latest l ON l.contract_id = c.id
WHERE c.status = 'active' AND NOT EXISTS (SELECT 1 FROM states s WHERE s.contract_id = c.id AND s.status = 'success')
