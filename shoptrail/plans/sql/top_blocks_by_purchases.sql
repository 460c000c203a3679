-- uses: geo
SELECT r.network, l.country, count(*) AS purchases, sum(CAST(a.price AS DOUBLE)) AS total_sum
FROM addr a JOIN ranges r ON a.ip_num BETWEEN r.ip_start AND r.ip_end
LEFT JOIN locs l ON l.country_id = r.registered_country_geoname_id
GROUP BY r.network, l.country ORDER BY purchases DESC, r.network ASC LIMIT 20
