-- uses: geo
SELECT country, count(DISTINCT ip_num) AS addresses, count(*) AS purchases
FROM resolved WHERE country IS NOT NULL GROUP BY country
