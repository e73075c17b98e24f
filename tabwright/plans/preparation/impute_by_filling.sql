-- Every missing crash cell with its frequent and its constant fill.
WITH cells AS (
    SELECT id, variable, CASE WHEN data_type != 'DOUBLE' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
    FROM (SELECT crash_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM crashes)
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (id))))
    JOIN (SELECT column_name AS variable, column_type AS data_type FROM (DESCRIBE crashes)) USING (variable)
), counts AS (
    SELECT variable, is_number, v, CASE WHEN is_number THEN TRY_CAST(v AS DOUBLE) END AS x, count(*) AS n
    FROM cells WHERE v IS NOT NULL AND variable NOT IN ('crash_id', 'crash_date') GROUP BY ALL
), fills AS (
    SELECT variable,
           CASE WHEN count(*) = 2 THEN 'binary' WHEN is_number THEN 'numeric' ELSE 'symbolic' END AS kind,
           CASE WHEN count(*) = 2 THEN first(x ORDER BY n DESC, x) ELSE sum(x * n) / sum(n) END AS frequent_number,
           CASE WHEN NOT is_number THEN NULL WHEN count(*) = 2 THEN 0 ELSE -1 END::DOUBLE AS constant_number,
           CASE WHEN NOT is_number THEN first(v ORDER BY n DESC, v) END AS frequent_text,
           CASE WHEN is_number THEN NULL WHEN count(*) = 2 THEN 'False' ELSE 'NA' END AS constant_text
    FROM counts GROUP BY variable, is_number
)
SELECT id AS crash_id, fills.* FROM cells JOIN fills USING (variable) WHERE v IS NULL
