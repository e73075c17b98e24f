-- The kind, distinct values and missing values of every crash column.
WITH cells AS (
    SELECT id, variable, CASE WHEN data_type != 'DOUBLE' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
    FROM (SELECT crash_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM crashes)
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (id))))
    JOIN (SELECT column_name AS variable, column_type AS data_type FROM (DESCRIBE crashes)) USING (variable)
), profile AS (
    SELECT variable, count(*) AS n_rows, count(DISTINCT v) AS n_distinct, count(*) - count(v) AS n_null,
           CASE WHEN count(DISTINCT v) = 2 THEN 'binary'
                WHEN count(TRY_CAST(v AS DOUBLE)) = count(v) THEN 'numeric'
                WHEN count(try_strptime(v, ['%m/%d/%Y %I:%M:%S %p', '%Y-%m-%d'])) = count(v) THEN 'date'
                ELSE 'symbolic' END AS kind,
           count(*) FILTER (upper(v) IN ('UNKNOWN', 'UNABLE TO DETERMINE', 'NOT APPLICABLE', '?', 'MISSING'))
               AS n_implicit
    FROM cells GROUP BY variable
)
SELECT variable, kind, (count(*) OVER (PARTITION BY kind))::INTEGER AS kind_count, n_rows, n_distinct, n_null,
       n_implicit, (row_number() OVER (ORDER BY n_null + n_implicit DESC, variable))::INTEGER AS missing_rank,
       n_distinct >= 0.9 * n_rows AS id_like
FROM profile
