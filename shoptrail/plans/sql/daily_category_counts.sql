SELECT dt, category, count(*) AS c FROM purchases GROUP BY dt, category
