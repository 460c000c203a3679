-- uses: geo
, f AS (SELECT string_split(value, ',') AS p FROM purchase_lines),
r AS (
  SELECT p, CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
      THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S%z') END AS ts,
    CASE WHEN regexp_full_match(p[5], '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
      THEN list_transform(string_split(p[5], '.'), lambda x: TRY_CAST(x AS BIGINT)) END AS o
  FROM f WHERE len(p) = 5 AND regexp_full_match(p[2], '[+-]?[0-9]+(\.[0-9]+)?') AND p[4] IN (SELECT category FROM products)
),
valid AS (
  SELECT *, o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS num FROM r
  WHERE o[1] <= 255 AND o[2] <= 255 AND o[3] <= 255 AND o[4] <= 255
    AND ts BETWEEN TIMESTAMPTZ '2018-08-31 00:00:00+00' AND TIMESTAMPTZ '2018-10-28 00:00:00+00'
)
SELECT p[1] AS product_name, TRY_CAST(p[2] AS DECIMAL(18, 2)) AS price, ts AS purchase_ts, p[4] AS category, p[5] AS ip_address,
  l.country, substr(p[3], 1, 10) AS dt
FROM valid LEFT JOIN ranges g ON g.country_id IS NOT NULL AND num BETWEEN ip_start AND ip_end LEFT JOIN locs l ON l.country_id = g.country_id
