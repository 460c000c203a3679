-- uses: geo
SELECT ip_address, any_value(country) AS country FROM resolved WHERE ip_address IS NOT NULL GROUP BY ip_address
