-- Most common, smallest, largest and truncated mean basket size per buyer.
WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
us AS (SELECT user_id, max(order_completed_at) AS last_ts FROM lines GROUP BY user_id
       HAVING count(DISTINCT order_completed_at) >= 2),
history AS (SELECT l.* FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at < us.last_ts),
s AS (SELECT user_id, order_completed_at, count(DISTINCT cart) AS size FROM history GROUP BY 1, 2),
sz AS (SELECT user_id, first(size ORDER BY c DESC, size ASC) AS size_mode FROM
         (SELECT user_id, size, count(*) AS c FROM s GROUP BY 1, 2) GROUP BY user_id),
bs AS (SELECT s.user_id, sz.size_mode::BIGINT AS size_mode, min(size)::BIGINT AS size_min, max(size)::BIGINT AS size_max,
              floor(avg(size))::BIGINT AS size_mean FROM s JOIN sz USING (user_id) GROUP BY s.user_id, sz.size_mode)
SELECT * FROM bs
