-- Aggregates of every series by calendar day, week and month.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total FROM latest WHERE total IS NOT NULL
)
SELECT counter_id, period_kind, date_trunc(period_kind, ts)::TIMESTAMP AS period_start, count(*) AS n,
       sum(total)::BIGINT AS total_sum, min(total) AS total_min, max(total) AS total_max, avg(total) AS total_mean,
       median(total::DOUBLE) AS total_median
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM series) GROUP BY ALL
