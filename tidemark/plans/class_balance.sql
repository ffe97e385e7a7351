SELECT label::INT AS label, count(*) AS n, count(*) / (SELECT count(*) FROM churn_labels) AS share
FROM churn_labels GROUP BY label
