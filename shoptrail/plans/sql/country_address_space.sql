-- uses: geo
SELECT l.country, count(*) AS blocks, sum(CAST(1 AS BIGINT) << (32 - r.prefix)) AS addresses
FROM ranges r LEFT JOIN locs l ON l.country_id = r.country_id WHERE r.country_id IS NOT NULL
GROUP BY l.country
