-- Melts with final chemistry outside their furnace's 1.5-IQR fences.
WITH l AS (SELECT melt_id, furnace, 'C' AS col, "C"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Mn' AS col, "Mn"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Si' AS col, "Si"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'P' AS col, "P"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'S' AS col, "S"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Cr' AS col, "Cr"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Ni' AS col, "Ni"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Cu' AS col, "Cu"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Ti' AS col, "Ti"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Al' AS col, "Al"::DOUBLE AS v FROM melts),
f AS (SELECT furnace, col, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM l WHERE v IS NOT NULL GROUP BY 1, 2),
c AS (SELECT l.melt_id, count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS k
      FROM l JOIN f USING (furnace, col) WHERE v IS NOT NULL GROUP BY l.melt_id)
SELECT m.melt_id, m.furnace, coalesce(k, 0)::INT AS n_flags, coalesce(k, 0) > 0 AS outlier
FROM melts m LEFT JOIN c USING (melt_id)
