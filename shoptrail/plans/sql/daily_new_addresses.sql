-- uses: geo
, days AS (
  SELECT ip_num, country, regexp_extract(purchase_dt, '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', ['y', 'm', 'd']) AS p FROM resolved
),
seen AS (
  SELECT ip_num, country, min(TRY_CAST(lpad(p.y, 4, '0') || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE)) AS day
  FROM days WHERE ip_num IS NOT NULL AND p.y <> '' GROUP BY ALL
)
SELECT strftime(day, '%Y-%m-%d') AS event_day, country, count(*) AS new_addresses
FROM seen WHERE day IS NOT NULL AND country IS NOT NULL GROUP BY ALL
