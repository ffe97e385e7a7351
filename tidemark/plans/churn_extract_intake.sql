-- Every column from Var1 to Var190 is a number, every one from Var191 to Var230 a text.
WITH numbers AS (
  SELECT record_id, count(*) AS numbers, sum(abs(value)) AS total
  FROM (UNPIVOT (SELECT record_id, COLUMNS('^Var([1-9]|[1-9][0-9]|1[0-8][0-9]|190)$')::DOUBLE FROM churn_records) ON COLUMNS(* EXCLUDE record_id))
  WHERE NOT isnan(value) GROUP BY record_id),
texts AS (
  SELECT record_id, count(*) AS texts, sum(length(value)) AS characters
  FROM (UNPIVOT (SELECT record_id, COLUMNS('^Var(19[1-9]|2[0-9][0-9])$')::VARCHAR FROM churn_records) ON COLUMNS(* EXCLUDE record_id))
  WHERE value <> '' GROUP BY record_id)
SELECT record_id, (label = 1)::INT AS label, coalesce(numbers, 0)::INT AS numbers, coalesce(texts, 0)::INT AS texts,
       coalesce(total, 0) AS total, coalesce(characters, 0)::BIGINT AS characters
FROM churn_labels JOIN (SELECT record_id FROM churn_records) USING (record_id)
LEFT JOIN numbers USING (record_id) LEFT JOIN texts USING (record_id)
