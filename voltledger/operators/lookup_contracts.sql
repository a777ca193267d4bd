-- Every billing request with its contract, holder country and tariff code.
SELECT r.request_id, r.contract_id, c.id IS NOT NULL AS found, c.status, h.country, t.code
FROM invoice_requests r
LEFT JOIN contracts c ON c.id = r.contract_id
LEFT JOIN holders h ON h.id = c.client_id
LEFT JOIN tariffs t ON t.id = c.tariff_id
