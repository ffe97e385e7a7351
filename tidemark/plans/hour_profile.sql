-- Purchases per hour of day for each pair and for each item over all buyers.
WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
us AS (SELECT user_id, max(order_completed_at) AS last_ts FROM lines GROUP BY user_id
       HAVING count(DISTINCT order_completed_at) >= 2),
history AS (SELECT l.* FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at < us.last_ts),
px AS (SELECT user_id, cart, count(*) FILTER (WHERE hour(order_completed_at) = 0)::BIGINT AS hr0_x, count(*) FILTER (WHERE hour(order_completed_at) = 1)::BIGINT AS hr1_x, count(*) FILTER (WHERE hour(order_completed_at) = 2)::BIGINT AS hr2_x, count(*) FILTER (WHERE hour(order_completed_at) = 3)::BIGINT AS hr3_x, count(*) FILTER (WHERE hour(order_completed_at) = 4)::BIGINT AS hr4_x, count(*) FILTER (WHERE hour(order_completed_at) = 5)::BIGINT AS hr5_x, count(*) FILTER (WHERE hour(order_completed_at) = 6)::BIGINT AS hr6_x, count(*) FILTER (WHERE hour(order_completed_at) = 7)::BIGINT AS hr7_x, count(*) FILTER (WHERE hour(order_completed_at) = 8)::BIGINT AS hr8_x, count(*) FILTER (WHERE hour(order_completed_at) = 9)::BIGINT AS hr9_x, count(*) FILTER (WHERE hour(order_completed_at) = 10)::BIGINT AS hr10_x, count(*) FILTER (WHERE hour(order_completed_at) = 11)::BIGINT AS hr11_x, count(*) FILTER (WHERE hour(order_completed_at) = 12)::BIGINT AS hr12_x, count(*) FILTER (WHERE hour(order_completed_at) = 13)::BIGINT AS hr13_x, count(*) FILTER (WHERE hour(order_completed_at) = 14)::BIGINT AS hr14_x, count(*) FILTER (WHERE hour(order_completed_at) = 15)::BIGINT AS hr15_x, count(*) FILTER (WHERE hour(order_completed_at) = 16)::BIGINT AS hr16_x, count(*) FILTER (WHERE hour(order_completed_at) = 17)::BIGINT AS hr17_x, count(*) FILTER (WHERE hour(order_completed_at) = 18)::BIGINT AS hr18_x, count(*) FILTER (WHERE hour(order_completed_at) = 19)::BIGINT AS hr19_x, count(*) FILTER (WHERE hour(order_completed_at) = 20)::BIGINT AS hr20_x, count(*) FILTER (WHERE hour(order_completed_at) = 21)::BIGINT AS hr21_x, count(*) FILTER (WHERE hour(order_completed_at) = 22)::BIGINT AS hr22_x, count(*) FILTER (WHERE hour(order_completed_at) = 23)::BIGINT AS hr23_x FROM history GROUP BY user_id, cart),
py AS (SELECT cart, count(*) FILTER (WHERE hour(order_completed_at) = 0)::BIGINT AS hr0_y, count(*) FILTER (WHERE hour(order_completed_at) = 1)::BIGINT AS hr1_y, count(*) FILTER (WHERE hour(order_completed_at) = 2)::BIGINT AS hr2_y, count(*) FILTER (WHERE hour(order_completed_at) = 3)::BIGINT AS hr3_y, count(*) FILTER (WHERE hour(order_completed_at) = 4)::BIGINT AS hr4_y, count(*) FILTER (WHERE hour(order_completed_at) = 5)::BIGINT AS hr5_y, count(*) FILTER (WHERE hour(order_completed_at) = 6)::BIGINT AS hr6_y, count(*) FILTER (WHERE hour(order_completed_at) = 7)::BIGINT AS hr7_y, count(*) FILTER (WHERE hour(order_completed_at) = 8)::BIGINT AS hr8_y, count(*) FILTER (WHERE hour(order_completed_at) = 9)::BIGINT AS hr9_y, count(*) FILTER (WHERE hour(order_completed_at) = 10)::BIGINT AS hr10_y, count(*) FILTER (WHERE hour(order_completed_at) = 11)::BIGINT AS hr11_y, count(*) FILTER (WHERE hour(order_completed_at) = 12)::BIGINT AS hr12_y, count(*) FILTER (WHERE hour(order_completed_at) = 13)::BIGINT AS hr13_y, count(*) FILTER (WHERE hour(order_completed_at) = 14)::BIGINT AS hr14_y, count(*) FILTER (WHERE hour(order_completed_at) = 15)::BIGINT AS hr15_y, count(*) FILTER (WHERE hour(order_completed_at) = 16)::BIGINT AS hr16_y, count(*) FILTER (WHERE hour(order_completed_at) = 17)::BIGINT AS hr17_y, count(*) FILTER (WHERE hour(order_completed_at) = 18)::BIGINT AS hr18_y, count(*) FILTER (WHERE hour(order_completed_at) = 19)::BIGINT AS hr19_y, count(*) FILTER (WHERE hour(order_completed_at) = 20)::BIGINT AS hr20_y, count(*) FILTER (WHERE hour(order_completed_at) = 21)::BIGINT AS hr21_y, count(*) FILTER (WHERE hour(order_completed_at) = 22)::BIGINT AS hr22_y, count(*) FILTER (WHERE hour(order_completed_at) = 23)::BIGINT AS hr23_y FROM history GROUP BY cart)
SELECT px.user_id, px.cart, hr0_x, hr1_x, hr2_x, hr3_x, hr4_x, hr5_x, hr6_x, hr7_x, hr8_x, hr9_x, hr10_x, hr11_x, hr12_x, hr13_x, hr14_x, hr15_x, hr16_x, hr17_x, hr18_x, hr19_x, hr20_x, hr21_x, hr22_x, hr23_x, hr0_y, hr1_y, hr2_y, hr3_y, hr4_y, hr5_y, hr6_y, hr7_y, hr8_y, hr9_y, hr10_y, hr11_y, hr12_y, hr13_y, hr14_y, hr15_y, hr16_y, hr17_y, hr18_y, hr19_y, hr20_y, hr21_y, hr22_y, hr23_y
FROM px JOIN py USING (cart)
