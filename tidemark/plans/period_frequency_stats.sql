-- Spread of each pair's purchases per active month and year.
WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
us AS (SELECT user_id, max(order_completed_at) AS last_ts FROM lines GROUP BY user_id
       HAVING count(DISTINCT order_completed_at) >= 2),
history AS (SELECT l.* FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at < us.last_ts),
m AS (SELECT user_id, cart, count(*) AS c FROM history GROUP BY user_id, cart, year(order_completed_at), month(order_completed_at)),
y AS (SELECT user_id, cart, count(*) AS c FROM history GROUP BY user_id, cart, year(order_completed_at)),
ms AS (SELECT user_id, cart, min(c)::BIGINT AS month_min, max(c)::BIGINT AS month_max,
              floor(quantile_cont(c, 0.5))::BIGINT AS month_median FROM m GROUP BY 1, 2),
ys AS (SELECT user_id, cart, min(c)::BIGINT AS year_min, max(c)::BIGINT AS year_max,
              floor(quantile_cont(c, 0.5))::BIGINT AS year_median FROM y GROUP BY 1, 2)
SELECT * FROM ms JOIN ys USING (user_id, cart)
