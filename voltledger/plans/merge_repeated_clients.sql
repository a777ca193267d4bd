-- Clients merged by their fiscal id; each value comes from the first holder that has one.
WITH k AS (
    SELECT *, coalesce(nullif(translate(trim(fiscal_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
                       ' ' || id) AS key FROM holders
),
c AS (SELECT key, COUNT(*) AS contracts FROM contracts JOIN k ON k.id = client_id GROUP BY 1)
SELECT MIN(id) AS id, FIRST(fiscal_id ORDER BY id) FILTER (fiscal_id IS NOT NULL) AS fiscal_id,
       FIRST(full_name ORDER BY id) FILTER (full_name IS NOT NULL) AS full_name,
       FIRST(email ORDER BY id) FILTER (email IS NOT NULL) AS email,
       FIRST(country ORDER BY id) FILTER (country IS NOT NULL) AS country,
       FIRST(created_at ORDER BY id) FILTER (created_at IS NOT NULL) AS created_at,
       COUNT(*) AS holder_rows, coalesce(ANY_VALUE(c.contracts), 0) AS contracts
FROM k LEFT JOIN c USING (key) GROUP BY key
