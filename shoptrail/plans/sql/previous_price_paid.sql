WITH timed AS (
  SELECT product_name, purchase_dt, price, dt,
    CASE WHEN regexp_full_match(purchase_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}')
         THEN try_strptime(purchase_dt, '%Y-%m-%d %H:%M:%S%z') END AS ts
  FROM purchases
),
paid AS (SELECT product_name, ts, max(price) AS price FROM timed WHERE ts IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT t.product_name, t.purchase_dt, t.price, t.dt, p.ts AS previous_ts, p.price AS previous_price
FROM timed t ASOF LEFT JOIN paid p ON t.product_name = p.product_name AND t.ts > p.ts
