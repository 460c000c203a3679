SELECT dt, written_day, count(*) AS rows FROM (
  SELECT dt, coalesce(strftime(try_strptime(
           lpad(regexp_extract(purchase_dt, '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1), 4, '0') || '-' ||
           lpad(regexp_extract(purchase_dt, '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
           lpad(regexp_extract(purchase_dt, '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0'),
           '%Y-%m-%d'), '%Y-%m-%d'), 'unknown') AS written_day
  FROM purchases
) t WHERE written_day <> dt GROUP BY dt, written_day
