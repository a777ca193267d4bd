-- VAT rate of each contract from its holder's country.
SELECT c.id AS contract_id, h.country, CAST(CASE WHEN country = 'PT' THEN 0.23 WHEN country = 'ES' THEN 0.21 ELSE 0.21 END AS DECIMAL(5,4)) AS vat_rate
FROM contracts c LEFT JOIN holders h ON h.id = c.client_id
