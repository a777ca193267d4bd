-- Drafts issued or held back: the first sound draft of a contract and period without another invoice is issued.
WITH d AS (
    SELECT i.*, c.client_id,
           CASE WHEN NOT regexp_full_match(i.billing_period, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'INVALID_PERIOD'
                WHEN i.total_kwh IS NULL OR i.total_amount IS NULL THEN 'MISSING_AMOUNT'
                WHEN h.id IS NULL THEN 'NO_CLIENT' END AS fault
    FROM invoices i LEFT JOIN contracts c ON c.id = i.contract_id LEFT JOIN holders h ON h.id = c.client_id
    WHERE i.status = 'draft'
),
r AS (
    SELECT *, coalesce(fault, CASE WHEN EXISTS (
        SELECT 1 FROM invoices o WHERE o.contract_id = d.contract_id AND o.billing_period = d.billing_period AND o.status <> 'draft')
        OR EXISTS (SELECT 1 FROM d e WHERE e.contract_id = d.contract_id AND e.billing_period = d.billing_period
                   AND e.fault IS NULL AND e.id < d.id) THEN 'ALREADY_INVOICED' END) AS hold_reason
    FROM d
)
SELECT id, client_id, contract_id, billing_period, total_amount,
       CASE WHEN hold_reason IS NULL THEN 'issued' ELSE status END AS status,
       CASE WHEN hold_reason IS NULL THEN TIMESTAMP '2026-03-15 12:00:00' ELSE issued_at END AS issued_at, hold_reason
FROM r
