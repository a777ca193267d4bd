-- Invoice count and amount per period, holder country and status.
SELECT i.billing_period, h.country, i.status, count(*) AS invoices, CAST(sum(i.total_amount) AS DECIMAL(20,2)) AS total_amount
FROM invoices i LEFT JOIN contracts c ON c.id = i.contract_id LEFT JOIN holders h ON h.id = c.client_id
GROUP BY 1, 2, 3
