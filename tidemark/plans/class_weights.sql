WITH t AS (SELECT record_id, CASE WHEN label = 1 THEN 1 ELSE 0 END AS label FROM churn_labels WHERE record_id IN (SELECT record_id FROM churn_records))
SELECT record_id, label::INT AS label, (SELECT count(*) FROM t) / (2.0 * count(*) OVER (PARTITION BY label)) AS weight FROM t
