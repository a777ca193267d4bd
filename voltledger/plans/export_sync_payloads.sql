-- Documents of all eligible registration requests.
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
payloads AS (
    SELECT c.id AS contract_id,
           json_object('nif', h.fiscal_id, 'cups', c.cups,
                       'supply_address', json_object('street', c.street, 'city', c.city, 'postal_code', c.postal_code),
                       'tariff_code', t.code, 'start_date', strftime(c.start_date, '%Y-%m-%d'),
                       'estimated_annual_kwh', c.estimated_annual_kwh) AS payload
    FROM contracts c JOIN holders h ON h.id = c.client_id AND h.country = 'PT' LEFT JOIN tariffs t ON t.id = c.tariff_id
)
SELECT v.request_id, v.contract_id, p.payload FROM validated v JOIN payloads p ON p.contract_id = v.contract_id WHERE v.http_status = 200
