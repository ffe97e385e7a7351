-- Gain of targeting each 5% step of the ranked users.
WITH r AS (SELECT id, y_true, proba,
              row_number() OVER (ORDER BY proba DESC, id) AS rk,
              sum(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) OVER (ORDER BY proba DESC, id ROWS UNBOUNDED PRECEDING) AS tp
       FROM campaign_scores),
tot AS (SELECT count(*) AS big_n FROM campaign_scores),
t AS (SELECT i / 20.0 AS top, (big_n * i) // 20 AS n, big_n FROM range(1, 21) s(i), tot)
SELECT top, n::BIGINT AS n, coalesce(r.tp, 0)::BIGINT AS tp, coalesce(r.tp, 0) * 0.5 * 10 - n * 1.0 AS gain,
       (coalesce(r.tp, 0) * 0.5 * 10 - n * 1.0) / big_n AS gain_per_user
FROM t LEFT JOIN r ON r.rk = t.n
