-- Whole days from each pair's last purchase to the latest history time.
WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
us AS (SELECT user_id, max(order_completed_at) AS last_ts FROM lines GROUP BY user_id
       HAVING count(DISTINCT order_completed_at) >= 2),
history AS (SELECT l.* FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at < us.last_ts)
SELECT user_id, cart,
       floor((epoch((SELECT max(order_completed_at) FROM history)) - epoch(max(order_completed_at))) / 86400)::BIGINT AS days_since
FROM history GROUP BY user_id, cart
