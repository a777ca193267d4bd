-- Registration document of every Portuguese holder's contract.
WITH payloads AS (
    SELECT c.id AS contract_id,
           json_object('nif', h.fiscal_id, 'cups', c.cups,
                       'supply_address', json_object('street', c.street, 'city', c.city, 'postal_code', c.postal_code),
                       'tariff_code', t.code, 'start_date', strftime(c.start_date, '%Y-%m-%d'),
                       'estimated_annual_kwh', c.estimated_annual_kwh) AS payload
    FROM contracts c JOIN holders h ON h.id = c.client_id AND h.country = 'PT' LEFT JOIN tariffs t ON t.id = c.tariff_id
)
SELECT contract_id, payload FROM payloads
