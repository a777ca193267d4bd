-- Received invoices and their payments per client, with a running balance.
WITH b AS (SELECT i.*, c.client_id FROM invoices i JOIN contracts c ON c.id = i.contract_id WHERE i.status IN ('issued', 'paid', 'overdue')),
e AS (
    SELECT client_id, issued_at AS entry_time, 'invoice' AS entry_type, id AS entry_id, CAST(total_amount AS DECIMAL(11,2)) AS amount FROM b
    UNION ALL
    SELECT b.client_id, p.paid_at, 'payment', p.id, CAST(-p.amount AS DECIMAL(11,2)) FROM (SELECT DISTINCT * FROM payments) p JOIN b ON b.id = p.invoice_id
)
SELECT *, CAST(SUM(amount) OVER (PARTITION BY client_id ORDER BY entry_time, entry_type, entry_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(22,2)) AS balance
FROM e WHERE entry_time IS NOT NULL AND amount IS NOT NULL
