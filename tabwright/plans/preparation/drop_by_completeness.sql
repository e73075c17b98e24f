-- The crashes that hold 90% of all columns, after dropping columns present in under 10% of them.
WITH cells AS (
    SELECT id, variable, CASE WHEN data_type != 'DOUBLE' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
    FROM (SELECT crash_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM crashes)
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (id))))
    JOIN (SELECT column_name AS variable, column_type AS data_type FROM (DESCRIBE crashes)) USING (variable)
), judged AS (
    SELECT variable, 10 * count(v) >= count(*) AS kept FROM cells WHERE variable != 'crash_id' GROUP BY variable
)
SELECT id AS crash_id, (count(v) FILTER (kept))::INTEGER AS n_present,
       coalesce(list(variable ORDER BY variable) FILTER (kept AND v IS NULL), []) AS still_missing,
       coalesce(list(variable ORDER BY variable) FILTER (NOT kept), []) AS dropped_columns
FROM cells JOIN judged USING (variable) GROUP BY id HAVING 10 * n_present >= 9 * count(*)
