WITH listed AS (SELECT category, product_name, floor(min(price) / 10000)::BIGINT * 10000 AS band_from FROM products GROUP BY ALL),
sold AS (SELECT category, product_name, count(*) AS n, sum(price::DOUBLE) AS spent FROM purchases GROUP BY ALL)
SELECT l.category, band_from, count(*) AS products, coalesce(sum(n), 0)::BIGINT AS purchases, sum(spent) AS total_sum
FROM listed l LEFT JOIN sold s ON s.category = l.category AND s.product_name = l.product_name GROUP BY ALL
