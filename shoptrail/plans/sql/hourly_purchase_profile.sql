SELECT CASE WHEN regexp_full_match(purchase_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
             AND try_strptime(purchase_dt, '%Y-%m-%d %H:%M:%S%z') IS NOT NULL
            THEN CAST(substr(purchase_dt, 12, 2) AS INTEGER) END AS hour,
       count(*) AS purchases, sum(CAST(price AS DOUBLE)) AS total_sum
FROM purchases GROUP BY 1
