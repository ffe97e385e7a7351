-- Purchases per weekday for each pair and for each item over all buyers.
WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
us AS (SELECT user_id, max(order_completed_at) AS last_ts FROM lines GROUP BY user_id
       HAVING count(DISTINCT order_completed_at) >= 2),
history AS (SELECT l.* FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at < us.last_ts),
px AS (SELECT user_id, cart, count(*) FILTER (WHERE isodow(order_completed_at) = 1)::BIGINT AS Mo_x, count(*) FILTER (WHERE isodow(order_completed_at) = 2)::BIGINT AS Tu_x, count(*) FILTER (WHERE isodow(order_completed_at) = 3)::BIGINT AS We_x, count(*) FILTER (WHERE isodow(order_completed_at) = 4)::BIGINT AS Th_x, count(*) FILTER (WHERE isodow(order_completed_at) = 5)::BIGINT AS Fr_x, count(*) FILTER (WHERE isodow(order_completed_at) = 6)::BIGINT AS Sa_x, count(*) FILTER (WHERE isodow(order_completed_at) = 7)::BIGINT AS Su_x FROM history GROUP BY user_id, cart),
py AS (SELECT cart, count(*) FILTER (WHERE isodow(order_completed_at) = 1)::BIGINT AS Mo_y, count(*) FILTER (WHERE isodow(order_completed_at) = 2)::BIGINT AS Tu_y, count(*) FILTER (WHERE isodow(order_completed_at) = 3)::BIGINT AS We_y, count(*) FILTER (WHERE isodow(order_completed_at) = 4)::BIGINT AS Th_y, count(*) FILTER (WHERE isodow(order_completed_at) = 5)::BIGINT AS Fr_y, count(*) FILTER (WHERE isodow(order_completed_at) = 6)::BIGINT AS Sa_y, count(*) FILTER (WHERE isodow(order_completed_at) = 7)::BIGINT AS Su_y FROM history GROUP BY cart)
SELECT px.user_id, px.cart, Mo_x, Tu_x, We_x, Th_x, Fr_x, Sa_x, Su_x, Mo_y, Tu_y, We_y, Th_y, Fr_y, Sa_y, Su_y
FROM px JOIN py USING (cart)
