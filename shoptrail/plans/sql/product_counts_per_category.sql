SELECT category, product_name, count(*) AS c FROM purchases GROUP BY category, product_name
