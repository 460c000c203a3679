WITH addr AS (
  SELECT p.*,
    CASE WHEN regexp_full_match(ip_address, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
          AND TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) <= 255
          AND TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) <= 255
          AND TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) <= 255
          AND TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) <= 255
    THEN TRY_CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216
       + TRY_CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536
       + TRY_CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256
       + TRY_CAST(split_part(ip_address, '.', 4) AS BIGINT) END AS ip_num
  FROM purchases p
),
nets AS (
  SELECT b.*,
    TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) * 16777216
      + TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) * 65536
      + TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) * 256
      + TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) AS n,
    TRY_CAST(split_part(network, '/', 2) AS INTEGER) AS prefix
  FROM blocks b
),
ranges AS (
  SELECT *, (n // (CAST(1 AS BIGINT) << (32 - prefix))) * (CAST(1 AS BIGINT) << (32 - prefix)) AS ip_start,
    (n // (CAST(1 AS BIGINT) << (32 - prefix))) * (CAST(1 AS BIGINT) << (32 - prefix))
      + (CAST(1 AS BIGINT) << (32 - prefix)) - 1 AS ip_end,
    {id_col} AS country_id
  FROM nets
),
locs AS (
  SELECT country_id, coalesce(country_name, '') AS country, continent_name FROM locations
),
resolved AS (
  SELECT a.*, l.country, l.continent_name
  FROM addr a
  LEFT JOIN ranges r ON r.country_id IS NOT NULL AND a.ip_num BETWEEN r.ip_start AND r.ip_end
  LEFT JOIN locs l ON l.country_id = r.country_id
)
