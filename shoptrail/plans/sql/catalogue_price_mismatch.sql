WITH cat AS (SELECT DISTINCT product_name, category, price AS list_price FROM products)
SELECT c.product_name, c.category, c.list_price, count(*) AS rows,
       count(*) FILTER (WHERE p.price IS NULL OR p.price <> c.list_price) AS mismatched
FROM purchases p JOIN cat c ON p.product_name = c.product_name AND p.category = c.category
GROUP BY c.product_name, c.category, c.list_price
