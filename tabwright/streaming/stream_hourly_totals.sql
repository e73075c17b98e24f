-- The current totals of every counter by clock hour.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total FROM latest WHERE total IS NOT NULL
)
SELECT counter_id, date_trunc('hour', ts) AS hour_start, count(*) AS n, sum(total)::BIGINT AS total_sum,
       avg(total) AS total_mean
FROM series GROUP BY ALL
