-- Count, mean, deviation, extremes and quartiles of every numeric melt column.
WITH l AS (SELECT 'n_items' AS col, "n_items"::DOUBLE AS v FROM melts UNION ALL SELECT 'n_defects' AS col, "n_defects"::DOUBLE AS v FROM melts UNION ALL SELECT 'melt_volume' AS col, "melt_volume"::DOUBLE AS v FROM melts UNION ALL SELECT 'FeSiMn' AS col, "FeSiMn"::DOUBLE AS v FROM melts UNION ALL SELECT 'FeMn' AS col, "FeMn"::DOUBLE AS v FROM melts UNION ALL SELECT 'FeSi' AS col, "FeSi"::DOUBLE AS v FROM melts UNION ALL SELECT 'CaSi' AS col, "CaSi"::DOUBLE AS v FROM melts UNION ALL SELECT 'FeTi' AS col, "FeTi"::DOUBLE AS v FROM melts UNION ALL SELECT 'AB' AS col, "AB"::DOUBLE AS v FROM melts UNION ALL SELECT 'C_0' AS col, "C_0"::DOUBLE AS v FROM melts UNION ALL SELECT 'C_1' AS col, "C_1"::DOUBLE AS v FROM melts UNION ALL SELECT 'C_2' AS col, "C_2"::DOUBLE AS v FROM melts UNION ALL SELECT 'C_3' AS col, "C_3"::DOUBLE AS v FROM melts UNION ALL SELECT 'C' AS col, "C"::DOUBLE AS v FROM melts UNION ALL SELECT 'Mn_0' AS col, "Mn_0"::DOUBLE AS v FROM melts UNION ALL SELECT 'Mn_1' AS col, "Mn_1"::DOUBLE AS v FROM melts UNION ALL SELECT 'Mn_2' AS col, "Mn_2"::DOUBLE AS v FROM melts UNION ALL SELECT 'Mn_3' AS col, "Mn_3"::DOUBLE AS v FROM melts UNION ALL SELECT 'Mn' AS col, "Mn"::DOUBLE AS v FROM melts UNION ALL SELECT 'Si_0' AS col, "Si_0"::DOUBLE AS v FROM melts UNION ALL SELECT 'Si_1' AS col, "Si_1"::DOUBLE AS v FROM melts UNION ALL SELECT 'Si_2' AS col, "Si_2"::DOUBLE AS v FROM melts UNION ALL SELECT 'Si_3' AS col, "Si_3"::DOUBLE AS v FROM melts UNION ALL SELECT 'Si' AS col, "Si"::DOUBLE AS v FROM melts UNION ALL SELECT 'P_0' AS col, "P_0"::DOUBLE AS v FROM melts UNION ALL SELECT 'P_1' AS col, "P_1"::DOUBLE AS v FROM melts UNION ALL SELECT 'P_2' AS col, "P_2"::DOUBLE AS v FROM melts UNION ALL SELECT 'P_3' AS col, "P_3"::DOUBLE AS v FROM melts UNION ALL SELECT 'P' AS col, "P"::DOUBLE AS v FROM melts UNION ALL SELECT 'S_0' AS col, "S_0"::DOUBLE AS v FROM melts UNION ALL SELECT 'S_1' AS col, "S_1"::DOUBLE AS v FROM melts UNION ALL SELECT 'S_2' AS col, "S_2"::DOUBLE AS v FROM melts UNION ALL SELECT 'S_3' AS col, "S_3"::DOUBLE AS v FROM melts UNION ALL SELECT 'S' AS col, "S"::DOUBLE AS v FROM melts UNION ALL SELECT 'Cr_0' AS col, "Cr_0"::DOUBLE AS v FROM melts UNION ALL SELECT 'Cr_1' AS col, "Cr_1"::DOUBLE AS v FROM melts UNION ALL SELECT 'Cr_2' AS col, "Cr_2"::DOUBLE AS v FROM melts UNION ALL SELECT 'Cr_3' AS col, "Cr_3"::DOUBLE AS v FROM melts UNION ALL SELECT 'Cr' AS col, "Cr"::DOUBLE AS v FROM melts UNION ALL SELECT 'Ni_0' AS col, "Ni_0"::DOUBLE AS v FROM melts UNION ALL SELECT 'Ni' AS col, "Ni"::DOUBLE AS v FROM melts UNION ALL SELECT 'Cu_0' AS col, "Cu_0"::DOUBLE AS v FROM melts UNION ALL SELECT 'Cu' AS col, "Cu"::DOUBLE AS v FROM melts UNION ALL SELECT 'Ti_3' AS col, "Ti_3"::DOUBLE AS v FROM melts UNION ALL SELECT 'Ti' AS col, "Ti"::DOUBLE AS v FROM melts UNION ALL SELECT 'Al_3' AS col, "Al_3"::DOUBLE AS v FROM melts UNION ALL SELECT 'Al' AS col, "Al"::DOUBLE AS v FROM melts)
SELECT col AS "column", count(v)::BIGINT AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY col
