-- ROC-AUC after dropping the m highest-scored non-churners, by direct recount.
WITH
neg AS (SELECT id, proba, row_number() OVER (ORDER BY proba DESC, id) AS m FROM campaign_scores WHERE y_true <> 1),
ms AS (SELECT m FROM neg WHERE m <= 400 UNION ALL SELECT 0),
pos AS (SELECT proba FROM campaign_scores WHERE y_true = 1),
a AS (SELECT ms.m,
        (SELECT sum(CASE WHEN p.proba > n.proba THEN 1.0 WHEN p.proba = n.proba THEN 0.5 ELSE 0 END) FROM pos p, neg n WHERE n.m > ms.m)
        / ((SELECT count(*) FROM pos) * ((SELECT count(*) FROM neg) - ms.m)) AS auc FROM ms)
SELECT m::INT AS m, auc, 100 * (auc / (SELECT auc FROM a WHERE m = 1) - 1) AS gain_pct FROM a
