-- Threshold metrics and log loss at 0.5.
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE proba > 0.5 AND y_true = 1) AS tp, count(*) FILTER (WHERE proba > 0.5 AND y_true <> 1) AS fp,
         count(*) FILTER (WHERE proba <= 0.5 AND y_true = 1) AS fn, count(*) FILTER (WHERE proba <= 0.5 AND y_true <> 1) AS tn,
         avg(CASE WHEN y_true = 1 THEN -ln(least(greatest(proba, 1e-15), 1 - 1e-15))
                  ELSE -ln(1 - least(greatest(proba, 1e-15), 1 - 1e-15)) END) AS ll
  FROM campaign_scores),
m AS (SELECT *, tp / nullif(tp + fp, 0) AS pr, tp / nullif(tp + fn, 0) AS rc FROM c)
SELECT (tp + tn) / n AS accuracy, pr AS precision, rc AS recall, 2 * pr * rc / nullif(pr + rc, 0) AS f1, ll AS log_loss FROM m
