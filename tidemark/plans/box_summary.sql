-- Box-plot numbers of the defect rate per furnace.
WITH r AS (SELECT furnace, CAST(n_defects AS DOUBLE) / nullif(n_items, 0) AS v FROM melts WHERE CAST(n_defects AS DOUBLE) / nullif(n_items, 0) IS NOT NULL),
q AS (SELECT furnace, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM r GROUP BY furnace),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT r.furnace, count(*)::BIGINT AS n, any_value(q1) AS q1, any_value(med) AS median, any_value(q3) AS q3,
       min(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_lo, max(v) FILTER (WHERE v >= lo AND v <= hi) AS whisker_hi,
       count(*) FILTER (WHERE v < lo OR v > hi)::BIGINT AS n_outliers
FROM r JOIN f USING (furnace) GROUP BY r.furnace
