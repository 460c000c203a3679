-- uses: geo
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN a.ip_address IS NULL THEN 'missing'
              WHEN a.ip_num IS NULL THEN 'invalid'
              WHEN r.network IS NULL THEN 'gap'
              WHEN r.registered_country_geoname_id IS NULL THEN 'no_id'
              WHEN l.country_id IS NULL THEN 'unknown_id'
              ELSE 'resolved' END AS reason
  FROM addr a
  LEFT JOIN ranges r ON a.ip_num BETWEEN r.ip_start AND r.ip_end
  LEFT JOIN locs l ON l.country_id = r.registered_country_geoname_id
) t GROUP BY reason
