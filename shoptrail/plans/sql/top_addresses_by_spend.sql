-- uses: geo
SELECT ip_num, any_value(country) AS country, count(*) AS purchases, sum(CAST(price AS DOUBLE)) AS total_sum
FROM resolved WHERE ip_num IS NOT NULL GROUP BY ip_num
ORDER BY total_sum DESC NULLS LAST, ip_num ASC LIMIT 20
