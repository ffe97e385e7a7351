-- History orders per pair and their dense rank within the buyer.
WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
us AS (SELECT user_id, max(order_completed_at) AS last_ts FROM lines GROUP BY user_id
       HAVING count(DISTINCT order_completed_at) >= 2),
history AS (SELECT l.* FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at < us.last_ts)
SELECT user_id, cart, count(*)::BIGINT AS orders,
       (dense_rank() OVER (PARTITION BY user_id ORDER BY count(*)))::INT AS orders_rank
FROM history GROUP BY user_id, cart
