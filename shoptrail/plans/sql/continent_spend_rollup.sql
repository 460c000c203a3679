-- uses: geo
SELECT CASE grouping(continent_name, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'all' END AS level,
       continent_name, country, count(*) AS purchases, sum(CAST(price AS DOUBLE)) AS total_sum
FROM resolved WHERE country IS NOT NULL GROUP BY ROLLUP (continent_name, country)
