-- Top-k flags by reorders then orders for each basket-size statistic.
WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
us AS (SELECT user_id, max(order_completed_at) AS last_ts FROM lines GROUP BY user_id
       HAVING count(DISTINCT order_completed_at) >= 2),
history AS (SELECT l.* FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at < us.last_ts),
o AS (SELECT user_id, order_completed_at,
             dense_rank() OVER (PARTITION BY user_id ORDER BY order_completed_at) AS n
      FROM (SELECT DISTINCT user_id, order_completed_at FROM history)),
hn AS (SELECT h.user_id, h.cart, o.n FROM history h JOIN o USING (user_id, order_completed_at)),
r AS (SELECT a.user_id, a.cart, count(b.n)::BIGINT AS reorders FROM hn a
      LEFT JOIN hn b ON a.user_id = b.user_id AND a.cart = b.cart AND b.n = a.n + 1 GROUP BY a.user_id, a.cart),
rr AS (SELECT user_id, cart, reorders,
              (CASE WHEN reorders > 0 THEN dense_rank() OVER (PARTITION BY user_id, reorders > 0 ORDER BY reorders)
                    ELSE 0 END)::INT AS reorders_rank FROM r),
s AS (SELECT user_id, order_completed_at, count(DISTINCT cart) AS size FROM history GROUP BY 1, 2),
sz AS (SELECT user_id, first(size ORDER BY c DESC, size ASC) AS size_mode FROM
         (SELECT user_id, size, count(*) AS c FROM s GROUP BY 1, 2) GROUP BY user_id),
bs AS (SELECT s.user_id, sz.size_mode::BIGINT AS size_mode, min(size)::BIGINT AS size_min, max(size)::BIGINT AS size_max,
              floor(avg(size))::BIGINT AS size_mean FROM s JOIN sz USING (user_id) GROUP BY s.user_id, sz.size_mode),
oc AS (SELECT user_id, cart, count(*) AS orders FROM history GROUP BY 1, 2),
pos AS (SELECT rr.user_id, rr.cart,
               row_number() OVER (PARTITION BY rr.user_id ORDER BY rr.reorders DESC, oc.orders DESC, rr.cart) AS p
        FROM rr JOIN oc USING (user_id, cart))
SELECT pos.user_id, pos.cart, (p <= size_mode)::INT AS top_mode, (p <= size_min)::INT AS top_min,
       (p <= size_max)::INT AS top_max, (p <= size_mean)::INT AS top_mean
FROM pos JOIN bs USING (user_id)
