-- uses: geo
SELECT country, category, c FROM (
  SELECT country, category, c,
    row_number() OVER (PARTITION BY country ORDER BY c DESC, category ASC NULLS LAST) AS n
  FROM (SELECT country, category, count(*) AS c FROM resolved WHERE country IS NOT NULL GROUP BY country, category) a
) b WHERE n <= 3
