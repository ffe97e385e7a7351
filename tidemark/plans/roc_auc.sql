-- Exact ROC-AUC by comparing every churner with every other user.
WITH
p AS (SELECT proba FROM campaign_scores WHERE y_true = 1),
n AS (SELECT proba FROM campaign_scores WHERE y_true <> 1),
c AS (SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM n) AS n_neg)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN
         (SELECT sum(CASE WHEN p.proba > n.proba THEN 1.0 WHEN p.proba = n.proba THEN 0.5 ELSE 0 END) FROM p, n) / (n_pos * n_neg)
       END AS auc, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg FROM c
