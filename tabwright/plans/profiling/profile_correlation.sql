-- Absolute Pearson correlations of the flight numbers, and of complete crashes with their label.
WITH flight_numbers AS (
    SELECT flight_id, variable, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT flight_id, CAST(COLUMNS([
        'flight_year', 'flight_quarter', 'flight_month', 'day_of_month', 'day_of_week', 'crs_dep_time',
        'crs_arr_time', 'crs_elapsed_time', 'distance', 'dep_time', 'dep_delay', 'taxi_out', 'wheels_off',
        'air_time', 'wheels_on', 'taxi_in', 'arr_time', 'arr_delay', 'actual_elapsed_time'
    ]) AS DOUBLE) FROM flights)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (flight_id))))
), numbers AS (
    SELECT crash_id, crash_type, variable, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT crash_id, crash_type, CAST(COLUMNS([
        'num_units', 'injuries_total', 'injuries_fatal', 'injuries_incapacitating', 'injuries_non_incapacitating',
        'injuries_reported_not_evident', 'injuries_no_indication', 'crash_hour', 'crash_day_of_week', 'crash_month'
    ]) AS DOUBLE) FROM crashes)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (crash_id, crash_type))))
), complete AS (
    SELECT * FROM numbers WHERE crash_type IS NOT NULL QUALIFY count(x) OVER (PARTITION BY crash_id) = 10
), codes AS (
    SELECT crash_type, row_number() OVER (ORDER BY min(crash_id)) - 1 AS code FROM complete GROUP BY crash_type
), cells AS (
    SELECT 'flights' AS dataset, flight_id AS id, variable, x FROM flight_numbers
    UNION ALL SELECT 'crashes', crash_id, variable, x FROM complete
    UNION ALL SELECT DISTINCT 'crashes', crash_id, 'crash_type', code FROM complete JOIN codes USING (crash_type)
)
SELECT dataset, a.variable AS var_x, b.variable AS var_y, count(a.x + b.x) AS n,
       CASE WHEN isfinite(corr(a.x, b.x)) THEN abs(corr(a.x, b.x)) END AS abs_r
FROM cells a JOIN cells b USING (dataset, id) GROUP BY ALL
