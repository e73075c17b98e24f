-- Differences and trailing means of every series, within each set and across both.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total,
           row_number() OVER (PARTITION BY counter_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY counter_id) AS n, n * 9 // 10 AS n_train,
           if(i < n_train, 'Train', 'Test') AS set_tag
    FROM latest WHERE total IS NOT NULL
)
SELECT counter_id, ts, set_tag, total, total - lag(total) OVER in_set AS diff_1,
       diff_1 - (lag(total) OVER in_set - lag(total, 2) OVER in_set) AS diff_2,
       total - lag(total, 96) OVER in_set AS diff_96,
       CASE WHEN row_number() OVER in_set >= 96 THEN avg(total) OVER (in_set ROWS 95 PRECEDING) END AS rolling_96,
       CASE WHEN i >= 24 THEN avg(total) OVER (in_time ROWS 24 PRECEDING) END AS smooth_25,
       CASE WHEN i >= 49 THEN avg(total) OVER (in_time ROWS 49 PRECEDING) END AS smooth_50
FROM series
WINDOW in_time AS (PARTITION BY counter_id ORDER BY ts), in_set AS (PARTITION BY counter_id, set_tag ORDER BY ts)
