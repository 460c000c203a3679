SELECT strftime(timezone('UTC', arrival_ts), '%Y-%m-%d') AS arrival_day,
       count(*) AS lines,
       count(*) FILTER (WHERE dt = 'unknown') AS unknown_lines
FROM (
  SELECT arrival_ts, coalesce(strftime(try_strptime(
         lpad(regexp_extract(split_part(value, ',', 3), '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1), 4, '0') || '-' ||
         lpad(regexp_extract(split_part(value, ',', 3), '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
         lpad(regexp_extract(split_part(value, ',', 3), '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0'),
         '%Y-%m-%d'), '%Y-%m-%d'), 'unknown') AS dt
  FROM purchase_lines
) t GROUP BY 1
