-- Contracts inner-joined to holder and tariff.
SELECT c.id AS contract_id, c.status, c.client_id, h.full_name, h.fiscal_id, h.country, c.tariff_id, t.code,
       t.price_per_kwh, t.fixed_monthly, t.discount_percentage
FROM contracts c JOIN holders h ON h.id = c.client_id JOIN tariffs t ON t.id = c.tariff_id
