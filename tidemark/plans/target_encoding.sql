-- Out-of-fold smoothed target mean per item.
WITH lines AS (SELECT DISTINCT user_id, order_completed_at, cart FROM basket_log),
us AS (SELECT user_id, max(order_completed_at) AS last_ts FROM lines GROUP BY user_id
       HAVING count(DISTINCT order_completed_at) >= 2),
history AS (SELECT l.* FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at < us.last_ts),
last AS (SELECT l.user_id, l.cart FROM lines l JOIN us USING (user_id) WHERE l.order_completed_at = us.last_ts),
lab AS (SELECT DISTINCT h.user_id, h.cart, (user_id % 5)::INT AS fold,
               CASE WHEN EXISTS (SELECT 1 FROM last WHERE last.user_id = h.user_id AND last.cart = h.cart) THEN 1 ELSE 0 END AS target
        FROM history h)
SELECT a.user_id, a.cart, a.fold,
       ((SELECT coalesce(sum(b.target), 0) FROM lab b WHERE b.cart = a.cart AND b.fold <> a.fold)
        + 10 * (SELECT avg(c.target) FROM lab c WHERE c.fold <> a.fold))
       / ((SELECT count(*) FROM lab b WHERE b.cart = a.cart AND b.fold <> a.fold) + 10) AS enc
FROM lab a
