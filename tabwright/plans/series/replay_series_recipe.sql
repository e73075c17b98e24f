-- All five counts standardised, differenced within each set and averaged over 50 rows.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total, car_count, bike_count, bus_count, truck_count,
           row_number() OVER (PARTITION BY counter_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY counter_id) AS n, n * 9 // 10 AS n_train,
           if(i < n_train, 'Train', 'Test') AS set_tag
    FROM latest WHERE total + car_count + bike_count + bus_count + truck_count IS NOT NULL
), cells AS (
    SELECT * FROM series UNPIVOT (x FOR variable IN (total, car_count, bike_count, bus_count, truck_count))
), scalers AS (
    SELECT counter_id, variable, stddev_pop(x) AS std FROM cells WHERE set_tag = 'Train' GROUP BY ALL
), differences AS (
    SELECT counter_id, ts, set_tag, variable,
           (x - lag(x) OVER (PARTITION BY counter_id, variable, set_tag ORDER BY ts)) / if(std = 0, 1, std) AS d
    FROM cells JOIN scalers USING (counter_id, variable) QUALIFY d IS NOT NULL
), means AS (
    SELECT counter_id, ts, set_tag, variable, avg(d) OVER (in_time ROWS 49 PRECEDING) AS m FROM differences
    WINDOW in_time AS (PARTITION BY counter_id, variable ORDER BY ts) QUALIFY row_number() OVER in_time >= 50
)
SELECT * FROM means PIVOT (max(m) FOR variable IN ('total', 'car_count', 'bike_count', 'bus_count', 'truck_count'))
