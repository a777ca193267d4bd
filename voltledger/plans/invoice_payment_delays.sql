-- Days from issue to full payment, per holder country and tariff family.
WITH i AS (SELECT * FROM invoices WHERE status IN ('issued', 'paid', 'overdue') AND issued_at IS NOT NULL AND total_amount > 0),
p AS (SELECT DISTINCT * FROM payments WHERE paid_at IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT i.id, i.total_amount, a.paid_at, (SELECT SUM(amount) FROM p WHERE p.invoice_id = i.id AND p.paid_at <= a.paid_at) AS paid
      FROM i JOIN (SELECT DISTINCT invoice_id, paid_at FROM p) a ON a.invoice_id = i.id),
full_at AS (SELECT id, MIN(paid_at) AS settled_at FROM s
            WHERE NOT EXISTS (SELECT 1 FROM s l WHERE l.id = s.id AND l.paid_at >= s.paid_at AND l.paid < l.total_amount) GROUP BY 1),
d AS (
    SELECT h.country, CASE WHEN t.id IS NULL THEN NULL WHEN starts_with(t.code, 'FIX') THEN 'fixed' WHEN contains(t.code, 'INDEX') THEN 'indexed'
                           WHEN t.code = 'FLAT_RATE' THEN 'flat' ELSE 'unknown' END AS family,
           date_diff('day', i.issued_at::DATE, f.settled_at::DATE) AS days
    FROM i LEFT JOIN full_at f USING (id) LEFT JOIN contracts c ON c.id = i.contract_id
    LEFT JOIN holders h ON h.id = c.client_id LEFT JOIN tariffs t ON t.id = c.tariff_id
)
SELECT country, family, COUNT(days) AS settled, COUNT(*) - COUNT(days) AS unsettled, AVG(days) AS avg_days,
       MEDIAN(days) AS median_days, CAST(quantile_disc(days, 0.9) AS INTEGER) AS p90_days
FROM d GROUP BY 1, 2
