-- The latest message of every counter and interval, with its number of versions.
SELECT counter_id, ts, reading_id, received_at, total, car_count, bike_count, bus_count, truck_count,
       count(DISTINCT reading_id) OVER (PARTITION BY counter_id, ts) AS n_versions
FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
