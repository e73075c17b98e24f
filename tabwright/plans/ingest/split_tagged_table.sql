-- The range and mean of every feature by data set, set and class.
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
)
SELECT dataset, set_tag, label AS class_value, feature, feature_no,
       count(*) AS n, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean
FROM cells GROUP BY ALL
