-- Defect rate against carbon and sulphur removal among high-risk melts, outliers trimmed per furnace.
WITH high AS (
  SELECT furnace, CAST(n_defects AS DOUBLE) / nullif(n_items, 0) AS rate, C_0 - C_1 AS c, S_0 - S_1 AS s
  FROM melts WHERE CAST(n_defects AS DOUBLE) / nullif(n_items, 0) > 0.15),
removal AS (
  SELECT furnace, rate, 'deoxid' AS measure, CASE WHEN NOT isnan(c) THEN c END AS x FROM high
  UNION ALL SELECT furnace, rate, 'desulf', CASE WHEN NOT isnan(s) THEN s END FROM high),
quartiles AS (
  SELECT furnace, measure, quantile_cont(x, 0.25) AS x1, quantile_cont(x, 0.75) AS x3,
    quantile_cont(rate, 0.25) AS r1, quantile_cont(rate, 0.75) AS r3 FROM removal GROUP BY ALL),
marked AS (
  SELECT r.*, coalesce(x < x1 - 1.5 * (x3 - x1) - 1e-9 OR x > x3 + 1.5 * (x3 - x1) + 1e-9, false)
    OR rate < r1 - 1.5 * (r3 - r1) - 1e-9 OR rate > r3 + 1.5 * (r3 - r1) + 1e-9 AS gone
  FROM removal r JOIN quartiles q ON r.measure = q.measure AND r.furnace IS NOT DISTINCT FROM q.furnace),
fitted AS (
  SELECT furnace, measure, count(*) FILTER (gone) AS trimmed, count(x) FILTER (NOT gone) AS n,
    max(x) FILTER (NOT gone) - min(x) FILTER (NOT gone) > 1e-9 AS varied,
    regr_slope(rate, x) FILTER (NOT gone) AS slope, regr_intercept(rate, x) FILTER (NOT gone) AS intercept
  FROM marked GROUP BY ALL)
SELECT furnace, measure, trimmed, n, CASE WHEN varied THEN slope END AS slope,
  CASE WHEN varied THEN intercept END AS intercept FROM fitted
