-- Training examples of four rows each from every set of every series.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total, car_count, bike_count, bus_count, truck_count,
           row_number() OVER (PARTITION BY counter_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY counter_id) AS n, n * 9 // 10 AS n_train,
           if(i < n_train, 'Train', 'Test') AS set_tag
    FROM latest WHERE total + car_count + bike_count + bus_count + truck_count IS NOT NULL
)
SELECT counter_id, ts, set_tag, total AS target,
       list(total) OVER (in_set ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS lag_values,
       list(total) OVER (in_set ROWS 3 PRECEDING) AS shifted_values,
       list([total, car_count, bike_count, bus_count, truck_count])
           OVER (in_set ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS window_values
FROM series WINDOW in_set AS (PARTITION BY counter_id, set_tag ORDER BY ts) QUALIFY row_number() OVER in_set > 4
