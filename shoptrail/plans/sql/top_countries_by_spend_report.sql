-- uses: geo
SELECT country, sum(CAST(price AS DOUBLE)) AS total_sum
FROM resolved WHERE country IS NOT NULL GROUP BY country
ORDER BY total_sum DESC NULLS LAST, country ASC NULLS LAST LIMIT 10
