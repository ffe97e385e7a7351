-- Gaussian kernel density of final sulphur per furnace on 200 grid points.
WITH v AS (SELECT furnace, "S" AS v FROM melts WHERE "S" IS NOT NULL),
s AS (SELECT furnace, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v GROUP BY furnace HAVING count(*) >= 2),
g AS (SELECT i AS grid_index, (SELECT min(v) FROM v) + ((SELECT max(v) FROM v) - (SELECT min(v) FROM v)) * i / 199 AS x FROM range(0, 200) t(i))
SELECT s.furnace, g.grid_index::INT AS grid_index, g.x,
       sum(exp(-((g.x - v.v) / s.h) * ((g.x - v.v) / s.h) / 2) / (s.h * sqrt(2 * pi()))) / any_value(s.n) AS density
FROM s JOIN v USING (furnace), g GROUP BY s.furnace, g.grid_index, g.x
