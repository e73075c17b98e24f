-- Every counter's readings on its 15-minute grid.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), slots AS (
    SELECT counter_id, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM latest GROUP BY counter_id
)
SELECT counter_id, ts, reading_id IS NOT NULL AS observed, total, car_count, bike_count, bus_count, truck_count
FROM slots LEFT JOIN latest USING (counter_id, ts)
