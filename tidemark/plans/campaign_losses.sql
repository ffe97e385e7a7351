-- Churners lost by a campaign on the top 20%.
WITH r AS (SELECT id, y_true, proba,
              row_number() OVER (ORDER BY proba DESC, id) AS rk,
              sum(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) OVER (ORDER BY proba DESC, id ROWS UNBOUNDED PRECEDING) AS tp
       FROM campaign_scores),
tot AS (SELECT count(*) AS big_n FROM campaign_scores),
c AS (SELECT floor(big_n * 0.2) AS n FROM tot),
k AS (SELECT c.n, floor(coalesce((SELECT max(tp) FROM r WHERE rk <= c.n), 0) * 0.5) AS k FROM c)
SELECT id FROM r, k WHERE y_true = 1 AND (rk > k.n OR tp <= k.k)
