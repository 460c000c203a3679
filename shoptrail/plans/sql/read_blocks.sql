SELECT network, registered_country_geoname_id AS country_id FROM blocks
