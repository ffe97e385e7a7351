-- Expected and measured element gain from ferro-alloys and their ratio.
WITH x AS (SELECT m.melt_id, m.furnace, 'Mn' AS element, nullif((coalesce(m."FeSiMn", 0) * coalesce((SELECT "Mn" FROM additive_composition WHERE additive = 'FeSiMn'), 0) + coalesce(m."FeMn", 0) * coalesce((SELECT "Mn" FROM additive_composition WHERE additive = 'FeMn'), 0) + coalesce(m."FeSi", 0) * coalesce((SELECT "Mn" FROM additive_composition WHERE additive = 'FeSi'), 0) + coalesce(m."CaSi", 0) * coalesce((SELECT "Mn" FROM additive_composition WHERE additive = 'CaSi'), 0) + coalesce(m."FeTi", 0) * coalesce((SELECT "Mn" FROM additive_composition WHERE additive = 'FeTi'), 0) + coalesce(m."AB", 0) * coalesce((SELECT "Mn" FROM additive_composition WHERE additive = 'AB'), 0)) / m.melt_volume / 1000, 0) AS expected, coalesce(m."Mn_3", 0.01) - coalesce(m."Mn_2", 0.01) AS actual FROM melts m UNION ALL SELECT m.melt_id, m.furnace, 'Si' AS element, nullif((coalesce(m."FeSiMn", 0) * coalesce((SELECT "Si" FROM additive_composition WHERE additive = 'FeSiMn'), 0) + coalesce(m."FeMn", 0) * coalesce((SELECT "Si" FROM additive_composition WHERE additive = 'FeMn'), 0) + coalesce(m."FeSi", 0) * coalesce((SELECT "Si" FROM additive_composition WHERE additive = 'FeSi'), 0) + coalesce(m."CaSi", 0) * coalesce((SELECT "Si" FROM additive_composition WHERE additive = 'CaSi'), 0) + coalesce(m."FeTi", 0) * coalesce((SELECT "Si" FROM additive_composition WHERE additive = 'FeTi'), 0) + coalesce(m."AB", 0) * coalesce((SELECT "Si" FROM additive_composition WHERE additive = 'AB'), 0)) / m.melt_volume / 1000, 0) AS expected, coalesce(m."Si_3", 0.01) - coalesce(m."Si_2", 0.01) AS actual FROM melts m UNION ALL SELECT m.melt_id, m.furnace, 'Ti' AS element, nullif((coalesce(m."FeSiMn", 0) * coalesce((SELECT "Ti" FROM additive_composition WHERE additive = 'FeSiMn'), 0) + coalesce(m."FeMn", 0) * coalesce((SELECT "Ti" FROM additive_composition WHERE additive = 'FeMn'), 0) + coalesce(m."FeSi", 0) * coalesce((SELECT "Ti" FROM additive_composition WHERE additive = 'FeSi'), 0) + coalesce(m."CaSi", 0) * coalesce((SELECT "Ti" FROM additive_composition WHERE additive = 'CaSi'), 0) + coalesce(m."FeTi", 0) * coalesce((SELECT "Ti" FROM additive_composition WHERE additive = 'FeTi'), 0) + coalesce(m."AB", 0) * coalesce((SELECT "Ti" FROM additive_composition WHERE additive = 'AB'), 0)) / m.melt_volume / 1000, 0) AS expected, m."Ti_3" AS actual FROM melts m UNION ALL SELECT m.melt_id, m.furnace, 'Al' AS element, nullif((coalesce(m."FeSiMn", 0) * coalesce((SELECT "Al" FROM additive_composition WHERE additive = 'FeSiMn'), 0) + coalesce(m."FeMn", 0) * coalesce((SELECT "Al" FROM additive_composition WHERE additive = 'FeMn'), 0) + coalesce(m."FeSi", 0) * coalesce((SELECT "Al" FROM additive_composition WHERE additive = 'FeSi'), 0) + coalesce(m."CaSi", 0) * coalesce((SELECT "Al" FROM additive_composition WHERE additive = 'CaSi'), 0) + coalesce(m."FeTi", 0) * coalesce((SELECT "Al" FROM additive_composition WHERE additive = 'FeTi'), 0) + coalesce(m."AB", 0) * coalesce((SELECT "Al" FROM additive_composition WHERE additive = 'AB'), 0)) / m.melt_volume / 1000, 0) AS expected, m."Al_3" AS actual FROM melts m)
SELECT melt_id, furnace, element, expected, actual,
       CASE WHEN actual / expected BETWEEN 0 AND 1.05 THEN actual / expected END AS ratio FROM x
