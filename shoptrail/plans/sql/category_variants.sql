WITH codes AS (SELECT DISTINCT category AS code FROM products)
SELECT p.category, c.code AS canonical, count(*) AS rows
FROM purchases p LEFT JOIN codes c ON upper(regexp_replace(p.category, '^\s+|\s+$', '', 'g')) = c.code
WHERE p.category IS NOT NULL AND p.category NOT IN (SELECT code FROM codes)
GROUP BY p.category, c.code
