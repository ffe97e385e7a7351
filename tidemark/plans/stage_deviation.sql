-- Relative deviation of each stage sample from the final sample.
SELECT melt_id, furnace, 'C' AS feature, 0::INT AS stage, ("C_0" - "C") / nullif("C", 0) AS deviation FROM melts WHERE "C_0" IS NOT NULL AND "C" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'C' AS feature, 1::INT AS stage, ("C_1" - "C") / nullif("C", 0) AS deviation FROM melts WHERE "C_1" IS NOT NULL AND "C" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'C' AS feature, 2::INT AS stage, ("C_2" - "C") / nullif("C", 0) AS deviation FROM melts WHERE "C_2" IS NOT NULL AND "C" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'C' AS feature, 3::INT AS stage, ("C_3" - "C") / nullif("C", 0) AS deviation FROM melts WHERE "C_3" IS NOT NULL AND "C" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Mn' AS feature, 0::INT AS stage, ("Mn_0" - "Mn") / nullif("Mn", 0) AS deviation FROM melts WHERE "Mn_0" IS NOT NULL AND "Mn" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Mn' AS feature, 1::INT AS stage, ("Mn_1" - "Mn") / nullif("Mn", 0) AS deviation FROM melts WHERE "Mn_1" IS NOT NULL AND "Mn" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Mn' AS feature, 2::INT AS stage, ("Mn_2" - "Mn") / nullif("Mn", 0) AS deviation FROM melts WHERE "Mn_2" IS NOT NULL AND "Mn" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Mn' AS feature, 3::INT AS stage, ("Mn_3" - "Mn") / nullif("Mn", 0) AS deviation FROM melts WHERE "Mn_3" IS NOT NULL AND "Mn" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Si' AS feature, 0::INT AS stage, ("Si_0" - "Si") / nullif("Si", 0) AS deviation FROM melts WHERE "Si_0" IS NOT NULL AND "Si" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Si' AS feature, 1::INT AS stage, ("Si_1" - "Si") / nullif("Si", 0) AS deviation FROM melts WHERE "Si_1" IS NOT NULL AND "Si" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Si' AS feature, 2::INT AS stage, ("Si_2" - "Si") / nullif("Si", 0) AS deviation FROM melts WHERE "Si_2" IS NOT NULL AND "Si" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Si' AS feature, 3::INT AS stage, ("Si_3" - "Si") / nullif("Si", 0) AS deviation FROM melts WHERE "Si_3" IS NOT NULL AND "Si" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'P' AS feature, 0::INT AS stage, ("P_0" - "P") / nullif("P", 0) AS deviation FROM melts WHERE "P_0" IS NOT NULL AND "P" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'P' AS feature, 1::INT AS stage, ("P_1" - "P") / nullif("P", 0) AS deviation FROM melts WHERE "P_1" IS NOT NULL AND "P" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'P' AS feature, 2::INT AS stage, ("P_2" - "P") / nullif("P", 0) AS deviation FROM melts WHERE "P_2" IS NOT NULL AND "P" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'P' AS feature, 3::INT AS stage, ("P_3" - "P") / nullif("P", 0) AS deviation FROM melts WHERE "P_3" IS NOT NULL AND "P" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'S' AS feature, 0::INT AS stage, ("S_0" - "S") / nullif("S", 0) AS deviation FROM melts WHERE "S_0" IS NOT NULL AND "S" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'S' AS feature, 1::INT AS stage, ("S_1" - "S") / nullif("S", 0) AS deviation FROM melts WHERE "S_1" IS NOT NULL AND "S" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'S' AS feature, 2::INT AS stage, ("S_2" - "S") / nullif("S", 0) AS deviation FROM melts WHERE "S_2" IS NOT NULL AND "S" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'S' AS feature, 3::INT AS stage, ("S_3" - "S") / nullif("S", 0) AS deviation FROM melts WHERE "S_3" IS NOT NULL AND "S" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Cr' AS feature, 0::INT AS stage, ("Cr_0" - "Cr") / nullif("Cr", 0) AS deviation FROM melts WHERE "Cr_0" IS NOT NULL AND "Cr" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Cr' AS feature, 1::INT AS stage, ("Cr_1" - "Cr") / nullif("Cr", 0) AS deviation FROM melts WHERE "Cr_1" IS NOT NULL AND "Cr" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Cr' AS feature, 2::INT AS stage, ("Cr_2" - "Cr") / nullif("Cr", 0) AS deviation FROM melts WHERE "Cr_2" IS NOT NULL AND "Cr" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'Cr' AS feature, 3::INT AS stage, ("Cr_3" - "Cr") / nullif("Cr", 0) AS deviation FROM melts WHERE "Cr_3" IS NOT NULL AND "Cr" IS NOT NULL
