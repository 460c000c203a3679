-- uses: geo
, daily AS (
  SELECT country, dt, TRY_CAST(dt AS DATE) AS day, sum(CAST(price AS DOUBLE)) AS spend FROM resolved
  WHERE country IS NOT NULL AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dt AS DATE) IS NOT NULL GROUP BY ALL
)
SELECT a.country, a.dt, sum(b.spend) FILTER (WHERE a.day - b.day < 7) AS last_7_days, sum(b.spend) FILTER (WHERE a.day - b.day >= 7) AS previous_7_days
FROM daily a JOIN daily b ON a.country = b.country AND a.day - b.day BETWEEN 0 AND 13 GROUP BY a.country, a.dt
