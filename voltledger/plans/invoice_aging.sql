-- Unpaid (issued or overdue) invoices per holder country and days since issue, at 2026-03-15.
WITH unpaid AS (
    SELECT i.contract_id, i.total_amount, date_diff('day', CAST(i.issued_at AS DATE), DATE '2026-03-15') AS days
    FROM invoices i
    WHERE i.status IN ('issued', 'overdue') AND i.issued_at IS NOT NULL
)
SELECT h.country,
       CASE WHEN days < 0 THEN 'future' WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE '90+' END AS age_bucket,
       count(*) AS invoices, CAST(sum(u.total_amount) AS DECIMAL(20,2)) AS total_amount
FROM unpaid u LEFT JOIN contracts c ON c.id = u.contract_id LEFT JOIN holders h ON h.id = c.client_id
GROUP BY 1, 2
