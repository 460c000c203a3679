SELECT value, count(*) AS copies,
       timezone('UTC', min(arrival_ts)) AS first_arrival, timezone('UTC', max(arrival_ts)) AS last_arrival
FROM purchase_lines GROUP BY value HAVING count(*) > 1
