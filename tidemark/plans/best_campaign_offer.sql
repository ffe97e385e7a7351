-- Best offer cost and audience size per acceptance slope, by exhaustive search.
WITH r AS (SELECT id, y_true, proba,
              row_number() OVER (ORDER BY proba DESC, id) AS rk,
              sum(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) OVER (ORDER BY proba DESC, id ROWS UNBOUNDED PRECEDING) AS tp
       FROM campaign_scores),
tot AS (SELECT count(*) AS big_n FROM campaign_scores),
s AS (SELECT k, i / 100 AS cost FROM (VALUES (0.1), (0.2), (0.3)) v(k), range(0, 201) c(i)),
cand AS (SELECT rk AS n, tp FROM r UNION ALL SELECT 0, 0),
g AS (SELECT s.k, s.cost, cand.n, (cand.tp * (1 / (1 + exp(-(2 * s.cost / 2 - 1) / s.k))) * 10 - cand.n * s.cost) / tot.big_n AS gain
      FROM cand, s, tot)
SELECT k, arg_max(cost, (gain, -cost, -n)) AS best_cost, arg_max(n, (gain, -cost, -n))::BIGINT AS best_n,
       max(gain) AS gain_per_user, max(gain) * 50000000 AS total_gain
FROM g GROUP BY k
