-- The spread and the outliers of departure delays at each airport.
WITH delays AS (
    SELECT origin, CASE WHEN isfinite(dep_delay) THEN dep_delay END AS x FROM flights WHERE origin IS NOT NULL
), summary AS (
    SELECT origin, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM delays GROUP BY ALL
)
SELECT origin, count(*) AS n_flights, n, mean, std, q1, q3,
       count(*) FILTER (NOT x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS iqr_outliers,
       count(*) FILTER (abs(x - mean) > 2 * std) AS std_outliers
FROM summary JOIN delays USING (origin) GROUP BY ALL
