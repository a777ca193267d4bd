-- Active contracts per holder country and current tariff family.
SELECT h.country, coalesce(CASE WHEN starts_with(code, 'FIX') THEN 'fixed' WHEN contains(code, 'INDEX') THEN 'indexed' WHEN code = 'FLAT_RATE' THEN 'flat' END, 'unknown') AS family, count(*) AS contracts
FROM contracts c JOIN holders h ON h.id = c.client_id JOIN tariffs t ON t.id = c.tariff_id
WHERE c.status = 'active'
GROUP BY 1, 2
