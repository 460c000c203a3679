-- uses: geo
SELECT country, count(*) AS purchases, sum(CAST(price AS DOUBLE)) AS total_sum,
       count(*) / sum(count(*)) OVER () AS purchase_share,
       sum(CAST(price AS DOUBLE)) / sum(sum(CAST(price AS DOUBLE))) OVER () AS spend_share
FROM resolved WHERE country IS NOT NULL GROUP BY country
