-- The held value, the previous value and the trend line beside every value of every series.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total,
           row_number() OVER (PARTITION BY counter_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY counter_id) AS n, n * 9 // 10 AS n_train,
           if(i < n_train, 'Train', 'Test') AS set_tag
    FROM latest WHERE total IS NOT NULL
), fits AS (
    SELECT counter_id, arg_max(total, i)::DOUBLE AS persistence, regr_slope(total, i) AS slope,
           regr_intercept(total, i) AS intercept
    FROM series WHERE set_tag = 'Train' AND n_train >= 2 GROUP BY counter_id
)
SELECT counter_id, ts, set_tag, i::INTEGER AS row_index, total AS actual, persistence,
       (lag(total, 1, 0) OVER in_time)::DOUBLE AS one_step, intercept + slope * i AS linear_trend
FROM series JOIN fits USING (counter_id) WINDOW in_time AS (PARTITION BY counter_id ORDER BY ts)
