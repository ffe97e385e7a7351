WITH t AS (SELECT r.*, CASE WHEN l.label = 1 THEN 1 ELSE 0 END AS label FROM churn_records r JOIN churn_labels l USING (record_id)),
n AS (SELECT count(*) FILTER (WHERE label = 1)::DOUBLE AS n1, count(*) FILTER (WHERE label = 0)::DOUBLE AS n0 FROM t),
lv AS (SELECT 'Var191' AS "column", Var191 AS level, label FROM t WHERE Var191 IS NOT NULL
UNION ALL SELECT 'Var192' AS "column", Var192 AS level, label FROM t WHERE Var192 IS NOT NULL
UNION ALL SELECT 'Var193' AS "column", Var193 AS level, label FROM t WHERE Var193 IS NOT NULL
UNION ALL SELECT 'Var194' AS "column", Var194 AS level, label FROM t WHERE Var194 IS NOT NULL
UNION ALL SELECT 'Var195' AS "column", Var195 AS level, label FROM t WHERE Var195 IS NOT NULL
UNION ALL SELECT 'Var196' AS "column", Var196 AS level, label FROM t WHERE Var196 IS NOT NULL
UNION ALL SELECT 'Var197' AS "column", Var197 AS level, label FROM t WHERE Var197 IS NOT NULL
UNION ALL SELECT 'Var198' AS "column", Var198 AS level, label FROM t WHERE Var198 IS NOT NULL
UNION ALL SELECT 'Var199' AS "column", Var199 AS level, label FROM t WHERE Var199 IS NOT NULL
UNION ALL SELECT 'Var200' AS "column", Var200 AS level, label FROM t WHERE Var200 IS NOT NULL
UNION ALL SELECT 'Var201' AS "column", Var201 AS level, label FROM t WHERE Var201 IS NOT NULL
UNION ALL SELECT 'Var202' AS "column", Var202 AS level, label FROM t WHERE Var202 IS NOT NULL
UNION ALL SELECT 'Var203' AS "column", Var203 AS level, label FROM t WHERE Var203 IS NOT NULL
UNION ALL SELECT 'Var204' AS "column", Var204 AS level, label FROM t WHERE Var204 IS NOT NULL
UNION ALL SELECT 'Var205' AS "column", Var205 AS level, label FROM t WHERE Var205 IS NOT NULL
UNION ALL SELECT 'Var206' AS "column", Var206 AS level, label FROM t WHERE Var206 IS NOT NULL
UNION ALL SELECT 'Var207' AS "column", Var207 AS level, label FROM t WHERE Var207 IS NOT NULL
UNION ALL SELECT 'Var208' AS "column", Var208 AS level, label FROM t WHERE Var208 IS NOT NULL
UNION ALL SELECT 'Var209' AS "column", Var209 AS level, label FROM t WHERE Var209 IS NOT NULL
UNION ALL SELECT 'Var210' AS "column", Var210 AS level, label FROM t WHERE Var210 IS NOT NULL
UNION ALL SELECT 'Var211' AS "column", Var211 AS level, label FROM t WHERE Var211 IS NOT NULL
UNION ALL SELECT 'Var212' AS "column", Var212 AS level, label FROM t WHERE Var212 IS NOT NULL
UNION ALL SELECT 'Var213' AS "column", Var213 AS level, label FROM t WHERE Var213 IS NOT NULL
UNION ALL SELECT 'Var214' AS "column", Var214 AS level, label FROM t WHERE Var214 IS NOT NULL
UNION ALL SELECT 'Var215' AS "column", Var215 AS level, label FROM t WHERE Var215 IS NOT NULL
UNION ALL SELECT 'Var216' AS "column", Var216 AS level, label FROM t WHERE Var216 IS NOT NULL
UNION ALL SELECT 'Var217' AS "column", Var217 AS level, label FROM t WHERE Var217 IS NOT NULL
UNION ALL SELECT 'Var218' AS "column", Var218 AS level, label FROM t WHERE Var218 IS NOT NULL
UNION ALL SELECT 'Var219' AS "column", Var219 AS level, label FROM t WHERE Var219 IS NOT NULL
UNION ALL SELECT 'Var220' AS "column", Var220 AS level, label FROM t WHERE Var220 IS NOT NULL
UNION ALL SELECT 'Var221' AS "column", Var221 AS level, label FROM t WHERE Var221 IS NOT NULL
UNION ALL SELECT 'Var222' AS "column", Var222 AS level, label FROM t WHERE Var222 IS NOT NULL
UNION ALL SELECT 'Var223' AS "column", Var223 AS level, label FROM t WHERE Var223 IS NOT NULL
UNION ALL SELECT 'Var224' AS "column", Var224 AS level, label FROM t WHERE Var224 IS NOT NULL
UNION ALL SELECT 'Var225' AS "column", Var225 AS level, label FROM t WHERE Var225 IS NOT NULL
UNION ALL SELECT 'Var226' AS "column", Var226 AS level, label FROM t WHERE Var226 IS NOT NULL
UNION ALL SELECT 'Var227' AS "column", Var227 AS level, label FROM t WHERE Var227 IS NOT NULL
UNION ALL SELECT 'Var228' AS "column", Var228 AS level, label FROM t WHERE Var228 IS NOT NULL
UNION ALL SELECT 'Var229' AS "column", Var229 AS level, label FROM t WHERE Var229 IS NOT NULL
UNION ALL SELECT 'Var230' AS "column", Var230 AS level, label FROM t WHERE Var230 IS NOT NULL),
c AS (SELECT "column", level, count(*) FILTER (WHERE label = 1)::DOUBLE AS tp, count(*) FILTER (WHERE label = 0)::DOUBLE AS fp FROM lv GROUP BY 1, 2),
m AS (SELECT "column", level, CASE WHEN (tp + fp) * (tp + (n1 - tp)) * ((n0 - fp) + fp) * ((n0 - fp) + (n1 - tp)) > 0
  THEN (tp * (n0 - fp) - fp * (n1 - tp)) / sqrt((tp + fp) * (tp + (n1 - tp)) * ((n0 - fp) + fp) * ((n0 - fp) + (n1 - tp))) ELSE 0 END AS mcc FROM c, n)
SELECT "column", level, mcc, row_number() OVER (ORDER BY abs(mcc) DESC, "column", level)::INT AS rank FROM m
QUALIFY rank <= 2000
