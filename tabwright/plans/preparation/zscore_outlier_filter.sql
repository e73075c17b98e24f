-- The largest z-score of each Train case, and whether the plain or the capped rule keeps it.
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
), stats AS (
    SELECT dataset, feature, avg(x) AS mean, stddev_pop(x) AS std
    FROM cells WHERE set_tag = 'Train' GROUP BY ALL HAVING stddev_samp(x) > 1e-9
), scores AS (
    SELECT dataset, case_id, max(abs(x - mean) / std) AS max_abs_z, round(max_abs_z, 9) AS z
    FROM cells LEFT JOIN stats USING (dataset, feature) WHERE set_tag = 'Train' GROUP BY dataset, case_id
)
SELECT dataset, case_id, max_abs_z,
       CASE WHEN z IS NULL THEN true
            WHEN dataset = 'flights' THEN z < 3 OR min(z) OVER whole >= 3
            WHEN avg((z > 5)::INTEGER) OVER whole > 0.05 THEN z < quantile_cont(z, 0.98) OVER whole
            ELSE z <= 5 END AS kept
FROM scores WINDOW whole AS (PARTITION BY dataset)
