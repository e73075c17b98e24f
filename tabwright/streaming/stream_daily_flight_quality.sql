-- The volume, class balance and missing values of flights by date and airline.
WITH cells AS (
    SELECT id, variable, CASE WHEN data_type != 'DOUBLE' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
    FROM (SELECT flight_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM flights)
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (id))))
    JOIN (SELECT column_name AS variable, column_type AS data_type FROM (DESCRIBE flights)) USING (variable)
), gaps AS (
    SELECT id AS flight_id, count(*) - count(v) AS n_gaps FROM cells GROUP BY id
)
SELECT flight_date, airline, count(*) AS n, count(cancelled) AS n_labelled, count(*) FILTER (cancelled) AS n_cancelled,
       avg(cancelled::INTEGER) AS cancelled_share, sum(n_gaps)::BIGINT AS missing_cells,
       count(*) FILTER (n_gaps > 0) AS incomplete_rows
FROM flights JOIN gaps USING (flight_id) WHERE flight_date IS NOT NULL AND airline IS NOT NULL GROUP BY ALL
