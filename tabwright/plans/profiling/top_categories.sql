-- The fifteen commonest values of every categorical crash column.
WITH cells AS (
    SELECT id, variable, CASE WHEN data_type != 'DOUBLE' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
    FROM (SELECT crash_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM crashes)
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (id))))
    JOIN (SELECT column_name AS variable, column_type AS data_type FROM (DESCRIBE crashes)) USING (variable)
), counts AS (
    SELECT variable, v AS category, count(*) AS n
    FROM cells WHERE NOT is_number AND variable != 'crash_date' AND v IS NOT NULL GROUP BY ALL
)
SELECT variable, (row_number() OVER (whole ORDER BY n DESC, category))::INTEGER AS rank_no, category, n,
       n / sum(n) OVER whole AS share, count(*) OVER whole AS n_distinct
FROM counts WINDOW whole AS (PARTITION BY variable) QUALIFY rank_no <= 15
