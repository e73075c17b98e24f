-- Every Test flight's chance of cancellation under Gaussian naive Bayes fitted on Train.
WITH cells AS (
    SELECT case_id, set_tag, cancelled AS label, feature, feature_no, x
    FROM flight_features UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (case_id, set_tag, cancelled))))
    JOIN (
        SELECT column_name AS feature, CAST(row_number() OVER () AS INTEGER) AS feature_no
        FROM (DESCRIBE flight_features) WHERE column_type = 'DOUBLE'
    ) USING (feature)
), train AS (
    SELECT * FROM cells WHERE set_tag = 'Train'
), classes AS (
    SELECT feature, label AS class, count(*) AS size, avg(x) AS mean,
           var_pop(x) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM train GROUP BY feature)) AS variance
    FROM train GROUP BY feature, label
), joints AS (
    SELECT case_id, label, class, ln(size) - 0.5 * sum(ln(variance) + pow(x - mean, 2) / variance) AS joint
    FROM cells JOIN classes USING (feature) WHERE set_tag = 'Test' GROUP BY case_id, label, class, size
)
SELECT case_id, label AS cancelled, 1 / (1 + exp(sum(if(class = 1, -joint, joint)))) AS probability,
       (sum(if(class = 1, joint, -joint)) > 0)::INTEGER AS prediction
FROM joints GROUP BY case_id, label
