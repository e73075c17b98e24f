-- The extent, step and completeness of every series.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total FROM latest WHERE total IS NOT NULL
), steps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER in_time) AS gap,
           epoch_us(ts) - epoch_us(first(ts) OVER in_time) AS elapsed
    FROM series WINDOW in_time AS (PARTITION BY counter_id ORDER BY ts)
)
SELECT counter_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, max(elapsed) // 1000000 AS span_seconds,
       CASE WHEN n >= 3 AND min(gap) = max(gap) THEN min(gap) // 1000000 END AS step_seconds,
       span_seconds // 900 + 1 AS grid_slots, grid_slots - count(*) FILTER (elapsed % 900000000 = 0) AS missing_slots,
       count(*) FILTER (elapsed % 900000000 != 0) AS off_grid, 100 * missing_slots / n AS missing_pct_observed,
       100 * missing_slots / grid_slots AS missing_pct_grid
FROM steps GROUP BY counter_id
