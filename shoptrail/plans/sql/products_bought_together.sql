-- uses: geo
, bought AS (SELECT DISTINCT ip_num, product_name FROM addr WHERE ip_num IS NOT NULL AND product_name IN (SELECT product_name FROM products)),
pairs AS (
  SELECT a.product_name, b.product_name AS related_name, count(*) AS buyers
  FROM bought a JOIN bought b ON a.ip_num = b.ip_num AND a.product_name <> b.product_name GROUP BY ALL
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY buyers DESC, related_name) <= 10
