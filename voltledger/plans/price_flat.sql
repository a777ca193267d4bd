-- The monthly fee of every flat-rate contract.
SELECT c.id AS contract_id, t.fixed_monthly AS net_amount
FROM contracts c JOIN tariffs t ON t.id = c.tariff_id WHERE t.code = 'FLAT_RATE'
