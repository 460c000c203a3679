SELECT category, product_name, c FROM (
  SELECT category, product_name, c,
    row_number() OVER (PARTITION BY category ORDER BY c DESC, product_name ASC NULLS LAST) AS n
  FROM (SELECT category, product_name, count(*) AS c FROM purchases GROUP BY category, product_name) a
) b WHERE n <= 10
