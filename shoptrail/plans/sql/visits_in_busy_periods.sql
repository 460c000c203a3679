-- uses: geo
, timed AS (
  SELECT category, ip_num, epoch_ms(CASE WHEN regexp_full_match(purchase_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
         THEN try_strptime(purchase_dt, '%Y-%m-%d %H:%M:%S%z') END) // 1000 AS s
  FROM addr
),
hours AS (SELECT category, s // 3600 AS h, count(*) AS n FROM timed WHERE s IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
busy AS (SELECT category, h FROM hours QUALIFY n > 2 * avg(n) OVER (PARTITION BY category)),
periods AS (
  SELECT category, min(h) * 3600 AS first, (max(h) + 1) * 3600 AS until
  FROM (SELECT *, h - row_number() OVER (PARTITION BY category ORDER BY h) AS run FROM busy) GROUP BY category, run
),
steps AS (SELECT ip_num, s, coalesce(s - lag(s) OVER (PARTITION BY ip_num ORDER BY s) >= 1800, true)::INT AS opens FROM timed WHERE s IS NOT NULL AND ip_num IS NOT NULL),
numbered AS (SELECT ip_num, s, sum(opens) OVER (PARTITION BY ip_num ORDER BY s ROWS UNBOUNDED PRECEDING) AS visit FROM steps),
spans AS (SELECT min(s) AS a, max(s) AS b FROM numbered GROUP BY ip_num, visit)
SELECT category, to_timestamp(first) AS period_start, to_timestamp(until) AS period_end,
  (SELECT count(*) FROM spans WHERE a < until AND b >= first) AS visits
FROM periods
