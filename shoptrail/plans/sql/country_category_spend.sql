-- uses: geo
SELECT country, category, count(*) AS purchases, sum(CAST(price AS DOUBLE)) AS total_sum
FROM resolved WHERE country IS NOT NULL GROUP BY country, category
