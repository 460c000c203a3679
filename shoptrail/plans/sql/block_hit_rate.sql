-- uses: geo
SELECT prefix, count(network) AS blocks, sum(purchases) AS purchases,
       sum(purchases) / sum(sum(purchases)) OVER () AS share
FROM (
  SELECT r.network, TRY_CAST(split_part(r.network, '/', 2) AS INTEGER) AS prefix, count(*) AS purchases
  FROM addr a LEFT JOIN ranges r ON a.ip_num BETWEEN r.ip_start AND r.ip_end
  GROUP BY r.network
) b GROUP BY prefix
