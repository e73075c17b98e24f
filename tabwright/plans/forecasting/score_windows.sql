-- The example model's prediction for every window of four totals.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total FROM latest WHERE total IS NOT NULL
)
SELECT counter_id, ts, lag(ts, 4) OVER in_time AS window_start, total AS actual,
       500 * tanh((lag(total, 4) OVER in_time + 2 * lag(total, 3) OVER in_time
           + 3 * lag(total, 2) OVER in_time + 4 * lag(total, 1) OVER in_time) / 5000) AS prediction
FROM series WINDOW in_time AS (PARTITION BY counter_id ORDER BY ts) QUALIFY window_start IS NOT NULL
