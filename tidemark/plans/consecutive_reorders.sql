-- Times each history item is in two consecutive orders of the buyer.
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
                    ELSE 0 END)::INT AS reorders_rank FROM r)
SELECT * FROM rr
