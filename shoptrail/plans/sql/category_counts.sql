SELECT category, count(*) AS c FROM purchases GROUP BY category
