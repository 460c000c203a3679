-- uses: geo
SELECT min(ip_start) AS ip_start, max(ip_end) AS ip_end, country_id, count(*) AS blocks FROM (
  SELECT *, sum(brk) OVER (PARTITION BY country_id ORDER BY ip_start ROWS UNBOUNDED PRECEDING) AS run FROM (
    SELECT ip_start, ip_end, country_id,
      CASE WHEN lag(ip_end) OVER (PARTITION BY country_id ORDER BY ip_start) + 1 = ip_start THEN 0 ELSE 1 END AS brk
    FROM ranges WHERE country_id IS NOT NULL
  ) a
) b GROUP BY country_id, run
