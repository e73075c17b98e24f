-- The summary, whiskers and outlier counts of every numeric flight column.
WITH numbers AS (
    SELECT flight_id, variable, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT flight_id, CAST(COLUMNS([
        'flight_year', 'flight_quarter', 'flight_month', 'day_of_month', 'day_of_week', 'crs_dep_time',
        'crs_arr_time', 'crs_elapsed_time', 'distance', 'dep_time', 'dep_delay', 'taxi_out', 'wheels_off',
        'air_time', 'wheels_on', 'taxi_in', 'arr_time', 'arr_delay', 'actual_elapsed_time'
    ]) AS DOUBLE) FROM flights)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (flight_id))))
), summary AS (
    SELECT variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM numbers GROUP BY ALL
)
SELECT summary.*,
       min(x) FILTER (x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (NOT x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS iqr_outliers,
       count(*) FILTER (abs(x - mean) > 2 * std) AS std2_outliers,
       count(*) FILTER (abs(x - mean) > 3 * std) AS std3_outliers
FROM summary JOIN numbers USING (variable) GROUP BY ALL
