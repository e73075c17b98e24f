-- The chi-squared score and rank of every feature of both modelling tables.
WITH crash_cells AS (
    SELECT case_id, set_tag, crash_type_enc AS label, feature, feature_no, x
    FROM crash_features UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (case_id, set_tag, crash_type_enc))))
    JOIN (
        SELECT column_name AS feature, CAST(row_number() OVER () AS INTEGER) AS feature_no
        FROM (DESCRIBE crash_features) WHERE column_type = 'DOUBLE'
    ) USING (feature)
), flight_cells AS (
    SELECT case_id, set_tag, cancelled AS label, feature, feature_no, x
    FROM flight_features UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (case_id, set_tag, cancelled))))
    JOIN (
        SELECT column_name AS feature, CAST(row_number() OVER () AS INTEGER) AS feature_no
        FROM (DESCRIBE flight_features) WHERE column_type = 'DOUBLE'
    ) USING (feature)
), cells AS (
    SELECT 'crashes' AS dataset, * FROM crash_cells UNION ALL SELECT 'flights', * FROM flight_cells
), classes AS (
    SELECT dataset, feature, feature_no, sum(greatest(x, 0)) AS observed,
           count(*) / sum(count(*)) OVER whole * sum(observed) OVER whole AS expected
    FROM cells WHERE set_tag = 'Train' GROUP BY dataset, feature, feature_no, label
    WINDOW whole AS (PARTITION BY dataset, feature)
), scores AS (
    SELECT dataset, feature, feature_no, sum(pow(observed - expected, 2) / nullif(expected, 0)) AS score
    FROM classes GROUP BY ALL
)
SELECT dataset, feature, score,
       (row_number() OVER (whole ORDER BY round(score, 9) DESC NULLS LAST, feature_no DESC))::INTEGER AS rank_no,
       rank_no <= if(dataset = 'flights', 9, greatest(15, count(*) OVER whole // 2)) AS selected
FROM scores WINDOW whole AS (PARTITION BY dataset)
