-- The example network's prediction for every window of 48 rows of the five counts.
WITH latest AS (
    SELECT *, total + 2 * car_count + 3 * bike_count + 4 * bus_count + 5 * truck_count AS blend FROM counter_readings
    QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT *, row_number() OVER (PARTITION BY counter_id ORDER BY ts) AS place FROM latest WHERE blend IS NOT NULL
)
SELECT counter_id, ts, min(ts) OVER earlier AS window_start, total AS actual,
       500 * tanh((sum(place * blend) OVER earlier - (place - 49) * sum(blend) OVER earlier) / 2000000) AS prediction
FROM series WINDOW earlier AS (PARTITION BY counter_id ORDER BY ts ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 48
