SELECT substr(f3, 1, 10) AS event_day,
       CAST(floor((epoch_us(arrival_ts) - epoch_us(ts)) / 86400000000.0) AS INTEGER) AS late_days,
       count(*) AS lines
FROM (
  SELECT arrival_ts, split_part(value, ',', 3) AS f3,
    CASE WHEN regexp_full_match(split_part(value, ',', 3), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
         THEN try_strptime(split_part(value, ',', 3), '%Y-%m-%d %H:%M:%S%z') END AS ts
  FROM purchase_lines
) t WHERE ts IS NOT NULL GROUP BY 1, 2
