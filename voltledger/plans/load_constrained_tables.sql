-- The first constraint that each rejected row breaks, parents before children.
WITH h0 AS (
    SELECT *, CASE WHEN fiscal_id IS NULL OR full_name IS NULL OR country IS NULL THEN 'NULL'
                   WHEN length(fiscal_id) > 20 OR length(full_name) > 200 OR length(email) > 150 OR length(country) > 2 THEN 'LENGTH' END AS fault
    FROM (SELECT DISTINCT * FROM holders)
),
h AS (SELECT id, coalesce(fault, CASE WHEN id > MIN(id) FILTER (fault IS NULL) OVER (PARTITION BY fiscal_id) THEN 'REPEATED' END) AS reason FROM h0),
t0 AS (
    SELECT *, CASE WHEN code IS NULL OR price_per_kwh IS NULL OR fixed_monthly IS NULL OR country IS NULL OR active IS NULL THEN 'NULL'
                   WHEN length(code) > 20 OR length(description) > 200 OR length(country) > 2 THEN 'LENGTH' END AS fault
    FROM (SELECT DISTINCT * FROM tariffs)
),
t AS (SELECT id, coalesce(fault, CASE WHEN id > MIN(id) FILTER (fault IS NULL) OVER (PARTITION BY code) THEN 'REPEATED' END) AS reason FROM t0),
c AS (
    SELECT id, CASE WHEN client_id IS NULL OR tariff_id IS NULL OR cups IS NULL OR start_date IS NULL OR status IS NULL THEN 'NULL'
                    WHEN status NOT IN ('active', 'cancelled', 'pending') THEN 'DOMAIN'
                    WHEN length(cups) > 25 OR length(status) > 20 THEN 'LENGTH'
                    WHEN client_id NOT IN (SELECT id FROM h WHERE reason IS NULL) OR tariff_id NOT IN (SELECT id FROM t WHERE reason IS NULL) THEN 'PARENT' END AS reason
    FROM (SELECT DISTINCT * FROM contracts)
),
r AS (
    SELECT id, CASE WHEN contract_id IS NULL OR reading_date IS NULL OR kwh_consumed IS NULL OR source IS NULL THEN 'NULL'
                    WHEN source NOT IN ('smart_meter', 'manual', 'estimate') THEN 'DOMAIN'
                    WHEN length(source) > 20 THEN 'LENGTH'
                    WHEN contract_id NOT IN (SELECT id FROM c WHERE reason IS NULL) THEN 'PARENT' END AS reason
    FROM (SELECT DISTINCT * FROM meter_readings)
),
i0 AS (
    SELECT *, CASE WHEN contract_id IS NULL OR billing_period IS NULL OR status IS NULL THEN 'NULL'
                   WHEN status NOT IN ('draft', 'issued', 'paid', 'overdue') THEN 'DOMAIN'
                   WHEN length(billing_period) > 7 OR length(status) > 20 THEN 'LENGTH'
                   WHEN contract_id NOT IN (SELECT id FROM c WHERE reason IS NULL) THEN 'PARENT' END AS fault
    FROM (SELECT DISTINCT * FROM invoices)
),
i AS (SELECT id, coalesce(fault, CASE WHEN id > MIN(id) FILTER (fault IS NULL) OVER (PARTITION BY contract_id, billing_period) THEN 'REPEATED' END) AS reason FROM i0)
SELECT 'holders' AS table_name, id AS row_id, reason FROM h WHERE reason IS NOT NULL
UNION ALL SELECT 'tariffs', id, reason FROM t WHERE reason IS NOT NULL
UNION ALL SELECT 'contracts', id, reason FROM c WHERE reason IS NOT NULL
UNION ALL SELECT 'meter_readings', id, reason FROM r WHERE reason IS NOT NULL
UNION ALL SELECT 'invoices', id, reason FROM i WHERE reason IS NOT NULL
