SELECT category, product_name, total_sum FROM (
  SELECT category, product_name, total_sum,
    row_number() OVER (PARTITION BY category ORDER BY total_sum DESC NULLS LAST, product_name ASC NULLS LAST) AS n
  FROM (SELECT category, product_name, sum(CAST(price AS DOUBLE)) AS total_sum FROM purchases
        GROUP BY category, product_name) a
) b WHERE n <= 10
