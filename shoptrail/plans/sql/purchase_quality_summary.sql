WITH codes AS (SELECT DISTINCT category FROM products WHERE category IS NOT NULL),
f AS (SELECT string_split(value, ',') AS parts FROM purchase_lines),
r AS (
  SELECT len(parts) = 5 AS fields_ok,
    coalesce(regexp_full_match(parts[2], '[+-]?[0-9]+(\.[0-9]+)?'), false) AS price_ok,
    CASE WHEN regexp_full_match(parts[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
         THEN try_strptime(parts[3], '%Y-%m-%d %H:%M:%S%z') END AS ts,
    coalesce(parts[4] IN (SELECT category FROM codes), false) AS category_ok,
    coalesce(regexp_full_match(parts[5], '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
      AND TRY_CAST(split_part(parts[5], '.', 1) AS BIGINT) <= 255
      AND TRY_CAST(split_part(parts[5], '.', 2) AS BIGINT) <= 255
      AND TRY_CAST(split_part(parts[5], '.', 3) AS BIGINT) <= 255
      AND TRY_CAST(split_part(parts[5], '.', 4) AS BIGINT) <= 255, false) AS address_ok
  FROM f
),
g AS (
  SELECT *, ts IS NOT NULL AS time_ok,
    coalesce(ts BETWEEN TIMESTAMPTZ '2018-08-31 00:00:00+00' AND TIMESTAMPTZ '2018-10-28 00:00:00+00', false) AS window_ok
  FROM r
)
SELECT count(*) AS total,
  count(*) FILTER (WHERE NOT fields_ok) AS bad_fields,
  count(*) FILTER (WHERE NOT price_ok) AS bad_price,
  count(*) FILTER (WHERE NOT time_ok) AS bad_time,
  count(*) FILTER (WHERE NOT window_ok) AS outside_window,
  count(*) FILTER (WHERE NOT category_ok) AS bad_category,
  count(*) FILTER (WHERE NOT address_ok) AS bad_address,
  count(*) FILTER (WHERE fields_ok AND price_ok AND time_ok AND window_ok AND category_ok AND address_ok) AS valid
FROM g
