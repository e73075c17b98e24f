-- The numbers and the coded label of the crashes that lack nothing but wholly empty columns.
WITH cells AS (
    SELECT id, variable, CASE WHEN data_type != 'DOUBLE' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v,
           data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AS is_number
    FROM (SELECT crash_id AS id, CAST(COLUMNS(*) AS VARCHAR) FROM crashes)
    UNPIVOT INCLUDE NULLS (v FOR variable IN (COLUMNS(* EXCLUDE (id))))
    JOIN (SELECT column_name AS variable, column_type AS data_type FROM (DESCRIBE crashes)) USING (variable)
), used AS (
    SELECT variable FROM cells GROUP BY variable HAVING count(nullif(v, '')) > 0
)
SELECT crash_id, (dense_rank() OVER (ORDER BY crash_type) - 1)::INTEGER AS crash_type,
       num_units, injuries_total, injuries_fatal, injuries_incapacitating, injuries_non_incapacitating,
       injuries_reported_not_evident, injuries_no_indication, crash_hour, crash_day_of_week, crash_month
FROM crashes
WHERE crash_id NOT IN (SELECT id FROM cells JOIN used USING (variable) WHERE nullif(v, '') IS NULL)
