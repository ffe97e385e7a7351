-- One row per melt and complete sample stage.
SELECT melt_id, furnace, '0' AS stage, "C_0" AS C, "Mn_0" AS Mn, "Si_0" AS Si, "P_0" AS P, "S_0" AS S, "Cr_0" AS Cr FROM melts WHERE "C_0" IS NOT NULL AND "Mn_0" IS NOT NULL AND "Si_0" IS NOT NULL AND "P_0" IS NOT NULL AND "S_0" IS NOT NULL AND "Cr_0" IS NOT NULL UNION ALL SELECT melt_id, furnace, '1' AS stage, "C_1" AS C, "Mn_1" AS Mn, "Si_1" AS Si, "P_1" AS P, "S_1" AS S, "Cr_1" AS Cr FROM melts WHERE "C_1" IS NOT NULL AND "Mn_1" IS NOT NULL AND "Si_1" IS NOT NULL AND "P_1" IS NOT NULL AND "S_1" IS NOT NULL AND "Cr_1" IS NOT NULL UNION ALL SELECT melt_id, furnace, '2' AS stage, "C_2" AS C, "Mn_2" AS Mn, "Si_2" AS Si, "P_2" AS P, "S_2" AS S, "Cr_2" AS Cr FROM melts WHERE "C_2" IS NOT NULL AND "Mn_2" IS NOT NULL AND "Si_2" IS NOT NULL AND "P_2" IS NOT NULL AND "S_2" IS NOT NULL AND "Cr_2" IS NOT NULL UNION ALL SELECT melt_id, furnace, '3' AS stage, "C_3" AS C, "Mn_3" AS Mn, "Si_3" AS Si, "P_3" AS P, "S_3" AS S, "Cr_3" AS Cr FROM melts WHERE "C_3" IS NOT NULL AND "Mn_3" IS NOT NULL AND "Si_3" IS NOT NULL AND "P_3" IS NOT NULL AND "S_3" IS NOT NULL AND "Cr_3" IS NOT NULL UNION ALL SELECT melt_id, furnace, 'mark' AS stage, "C" AS C, "Mn" AS Mn, "Si" AS Si, "P" AS P, "S" AS S, "Cr" AS Cr FROM melts WHERE "C" IS NOT NULL AND "Mn" IS NOT NULL AND "Si" IS NOT NULL AND "P" IS NOT NULL AND "S" IS NOT NULL AND "Cr" IS NOT NULL
