-- Label each history pair 1 when the item recurs in the buyer's last order.
WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
us AS (SELECT user_id, max(order_completed_at) AS last_ts FROM lines GROUP BY user_id
       HAVING count(DISTINCT order_completed_at) >= 2),
history AS (SELECT l.* FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at < us.last_ts),
last AS (SELECT l.user_id, l.cart FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at = us.last_ts)
SELECT DISTINCT h.user_id, h.cart,
       CASE WHEN EXISTS (SELECT 1 FROM last WHERE last.user_id = h.user_id AND last.cart = h.cart) THEN 1 ELSE 0 END::INT AS target
FROM history h
