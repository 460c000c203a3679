SELECT value, coalesce(strftime(try_strptime(
         lpad(regexp_extract(value, '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 1), 4, '0') || '-' ||
         lpad(regexp_extract(value, '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 2), 2, '0') || '-' ||
         lpad(regexp_extract(value, '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2})', 3), 2, '0'),
         '%Y-%m-%d'), '%Y-%m-%d'), 'unknown') AS dt
FROM purchase_lines
