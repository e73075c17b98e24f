-- The current totals of every counter with their trailing means.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
)
SELECT counter_id, ts, total,
       IF(row_number() OVER in_time >= 25, avg(total) OVER (in_time ROWS 24 PRECEDING), NULL) AS smooth_25,
       IF(row_number() OVER in_time >= 50, avg(total) OVER (in_time ROWS 49 PRECEDING), NULL) AS smooth_50
FROM latest WHERE total IS NOT NULL
WINDOW in_time AS (PARTITION BY counter_id ORDER BY ts)
