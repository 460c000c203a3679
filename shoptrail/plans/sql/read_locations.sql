SELECT country_id, coalesce(country_name, '') AS country FROM locations
