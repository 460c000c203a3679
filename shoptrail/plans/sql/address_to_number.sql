SELECT ip_address,
  CASE WHEN regexp_full_match(ip_address, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
        AND TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) <= 255
        AND TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) <= 255
        AND TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) <= 255
        AND TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) <= 255
  THEN TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216
     + TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536
     + TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256
     + TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) END AS ip_num
FROM (SELECT DISTINCT ip_address FROM purchases WHERE ip_address IS NOT NULL) d
