-- Paid and open amounts of received invoices, and the status that follows.
WITH p AS (
    SELECT invoice_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments)
    WHERE paid_at <= TIMESTAMP '2026-03-15 12:00:00' GROUP BY 1
),
b AS (
    SELECT i.id, i.status, i.issued_at, CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid_amount,
           CAST(i.total_amount - coalesce(p.paid, 0) AS DECIMAL(21,2)) AS open_amount
    FROM invoices i LEFT JOIN p ON p.invoice_id = i.id WHERE i.status IN ('issued', 'paid', 'overdue')
)
SELECT id, status,
       CASE WHEN open_amount IS NULL THEN status WHEN open_amount <= 0 THEN 'paid'
            WHEN issued_at + INTERVAL 30 DAY < TIMESTAMP '2026-03-15 12:00:00' THEN 'overdue' ELSE 'issued' END AS new_status,
       paid_amount, open_amount
FROM b
