SELECT product_name, category, count(*) AS rows FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM products c WHERE c.product_name = p.product_name AND c.category = p.category)
GROUP BY product_name, category
