-- uses: geo
SELECT r.ip_start, r.ip_end, r.country_id, l.country
FROM ranges r LEFT JOIN locs l ON l.country_id = r.country_id WHERE r.country_id IS NOT NULL
