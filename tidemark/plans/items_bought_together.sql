WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, order_completed_at FROM lines)),
uses AS (SELECT cart, count(*) AS n FROM lines GROUP BY cart),
pairs AS (
  SELECT a.cart AS item_a, b.cart AS item_b, count(*) AS orders
  FROM lines a JOIN lines b USING (user_id, order_completed_at)
  WHERE a.cart < b.cart GROUP BY ALL)
SELECT item_a, item_b, orders, orders / total.n AS support, orders / a.n AS confidence_ab, orders / b.n AS confidence_ba,
       orders * total.n / (a.n * b.n) AS lift
FROM pairs JOIN uses a ON a.cart = item_a JOIN uses b ON b.cart = item_b CROSS JOIN total
