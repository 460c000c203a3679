SELECT category, count(*) AS c FROM purchases GROUP BY category
ORDER BY c DESC, category ASC NULLS LAST LIMIT 10
