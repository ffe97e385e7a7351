-- Twelve shared equal-width bins per final element and furnace.
WITH l AS (SELECT melt_id, furnace, 'C' AS col, "C"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Mn' AS col, "Mn"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Si' AS col, "Si"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'P' AS col, "P"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'S' AS col, "S"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Cr' AS col, "Cr"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Ni' AS col, "Ni"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Cu' AS col, "Cu"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Ti' AS col, "Ti"::DOUBLE AS v FROM melts UNION ALL SELECT melt_id, furnace, 'Al' AS col, "Al"::DOUBLE AS v FROM melts),
r AS (SELECT col, min(v) AS lo, max(v) AS hi FROM l GROUP BY col HAVING count(v) > 0),
b AS (SELECT l.col, l.furnace, CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 12)) + 1, 12) END AS bin
      FROM l JOIN r USING (col) WHERE v IS NOT NULL),
g AS (SELECT r.col, fu.furnace, i AS bin, r.lo, r.hi FROM r, (SELECT DISTINCT furnace FROM melts) fu, range(1, 13) t(i))
SELECT g.col AS "column", g.furnace, g.bin::INT AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 12) AS bin_lo,
       g.lo + g.bin * ((g.hi - g.lo) / 12) AS bin_hi,
       (SELECT count(*) FROM b WHERE b.col = g.col AND b.furnace = g.furnace AND b.bin = g.bin)::BIGINT AS count
FROM g
