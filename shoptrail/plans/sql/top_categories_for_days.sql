SELECT category, count(*) AS c FROM purchases WHERE dt BETWEEN '2018-10-19' AND '2018-10-26'
GROUP BY category ORDER BY c DESC, category ASC NULLS LAST LIMIT 10
