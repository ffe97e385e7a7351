WITH t AS (SELECT record_id, CASE WHEN label = 1 THEN 1 ELSE 0 END AS label FROM churn_labels WHERE record_id IN (SELECT record_id FROM churn_records))
SELECT record_id, label::INT AS label,
  ((row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5('42:' || record_id), 1, 8))::BIGINT, record_id) - 1) % 5)::INT AS fold FROM t
