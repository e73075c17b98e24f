-- Twenty equal bins of every numeric flight column.
WITH numbers AS (
    SELECT flight_id, variable, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT flight_id, CAST(COLUMNS([
        'flight_year', 'flight_quarter', 'flight_month', 'day_of_month', 'day_of_week', 'crs_dep_time',
        'crs_arr_time', 'crs_elapsed_time', 'distance', 'dep_time', 'dep_delay', 'taxi_out', 'wheels_off',
        'air_time', 'wheels_on', 'taxi_in', 'arr_time', 'arr_delay', 'actual_elapsed_time'
    ]) AS DOUBLE) FROM flights)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (flight_id))))
), ranges AS (
    SELECT variable, count(*) AS total, min(x) - 0.5 * (min(x) = max(x))::INTEGER AS low,
           max(x) + 0.5 * (min(x) = max(x))::INTEGER AS high, (high - low) / 20 AS width
    FROM numbers WHERE x IS NOT NULL GROUP BY variable
), counts AS (
    SELECT variable, least(floor(20 * (x - low) / (high - low)), 19) AS bin_no, count(*) AS n
    FROM numbers JOIN ranges USING (variable) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT variable, bin_no::INTEGER AS bin_no, low + bin_no * width AS bin_low, bin_low + width AS bin_high,
       coalesce(n, 0) AS n, coalesce(n, 0) / (total * width) AS density
FROM (SELECT *, unnest(range(20)) AS bin_no FROM ranges) LEFT JOIN counts USING (variable, bin_no)
