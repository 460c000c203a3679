-- uses: geo
SELECT r.registered_country_geoname_id AS registered_id, r.geoname_id AS located_id,
       lr.country AS registered_country, ll.country AS located_country, count(*) AS purchases
FROM addr a
JOIN ranges r ON a.ip_num BETWEEN r.ip_start AND r.ip_end
  AND r.geoname_id IS NOT NULL AND r.registered_country_geoname_id IS NOT NULL
  AND r.geoname_id <> r.registered_country_geoname_id
LEFT JOIN locs lr ON lr.country_id = r.registered_country_geoname_id
LEFT JOIN locs ll ON ll.country_id = r.geoname_id
GROUP BY 1, 2, 3, 4
