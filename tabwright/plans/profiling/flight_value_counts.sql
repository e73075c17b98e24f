-- The frequency of every value of every text and boolean flight column.
WITH cells AS (
    SELECT id, variable, CASE WHEN data_type != 'DOUBLE' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
    FROM (SELECT flight_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM flights)
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (id))))
    JOIN (SELECT column_name AS variable, column_type AS data_type FROM (DESCRIBE flights)) USING (variable)
), counts AS (
    SELECT variable, v AS value, count(*) AS n
    FROM cells WHERE NOT is_number AND variable != 'flight_date' AND v IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER whole AS n_distinct, n / sum(n) OVER whole AS share
FROM counts WINDOW whole AS (PARTITION BY variable)
