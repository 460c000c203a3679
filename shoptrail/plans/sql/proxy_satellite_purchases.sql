-- uses: geo
SELECT r.is_anonymous_proxy, r.is_satellite_provider, count(*) AS purchases, sum(CAST(a.price AS DOUBLE)) AS total_sum
FROM addr a JOIN ranges r ON a.ip_num BETWEEN r.ip_start AND r.ip_end
GROUP BY r.is_anonymous_proxy, r.is_satellite_provider
