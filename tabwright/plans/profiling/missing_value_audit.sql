-- Missing cells, incomplete rows and repeated rows per class of both raw tables.
WITH flight_cells AS (
    SELECT id, variable, CASE WHEN data_type != 'DOUBLE' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
    FROM (SELECT flight_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM flights)
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (id))))
    JOIN (SELECT column_name AS variable, column_type AS data_type FROM (DESCRIBE flights)) USING (variable)
), crash_cells AS (
    SELECT id, variable, CASE WHEN data_type != 'DOUBLE' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
    FROM (SELECT crash_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM crashes)
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (id))))
    JOIN (SELECT column_name AS variable, column_type AS data_type FROM (DESCRIBE crashes)) USING (variable)
), used AS (
    SELECT * FROM (
        SELECT 'flights' AS dataset, * FROM flight_cells UNION ALL SELECT 'crashes', * FROM crash_cells
    ) WHERE variable NOT IN ('flight_id', 'crash_id')
    QUALIFY count(v) OVER (PARTITION BY dataset, variable) > 0
), records AS (
    SELECT dataset, coalesce(max(v) FILTER (variable IN ('cancelled', 'crash_type')), '(none)') AS class_value,
           count(*)::INTEGER AS n_columns, count(*) - count(v) AS gaps, list(v ORDER BY variable) AS content
    FROM used GROUP BY dataset, id
)
SELECT dataset, class_value, n_columns, count(*) AS n_rows, sum(gaps)::BIGINT AS missing_cells,
       count(*) FILTER (gaps > 0) AS incomplete_rows, count(*) - count(DISTINCT content) AS duplicate_rows,
       bool_and(gaps > 0) AS class_lost
FROM records GROUP BY ALL
