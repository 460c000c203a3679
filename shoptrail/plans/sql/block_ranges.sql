-- uses: geo
SELECT network, ip_start, ip_end, country_id FROM ranges WHERE country_id IS NOT NULL
