-- Order log lines of buyers kept after the two heavy-buyer rounds.
WITH
i AS (SELECT user_id, count(DISTINCT cart) AS n FROM basket_log GROUP BY user_id),
k1 AS (SELECT user_id FROM i WHERE n < (SELECT quantile_cont(n, 0.95) FROM i)),
r AS (SELECT user_id, count(*) AS n FROM basket_log WHERE user_id IN (SELECT user_id FROM k1) GROUP BY user_id),
k2 AS (SELECT user_id FROM r WHERE n < (SELECT quantile_cont(n, 0.9) FROM r))
SELECT user_id, order_completed_at, cart FROM basket_log WHERE user_id IN (SELECT user_id FROM k2)
