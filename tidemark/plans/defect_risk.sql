-- Defect rate and risk class of every melt.
SELECT melt_id, furnace, CAST(n_defects AS DOUBLE) / nullif(n_items, 0) AS defect_rate,
  CASE WHEN CAST(n_defects AS DOUBLE) / nullif(n_items, 0) > 0.15 THEN 'high' WHEN CAST(n_defects AS DOUBLE) / nullif(n_items, 0) IS NOT NULL THEN 'low' END AS defect_risk FROM melts
