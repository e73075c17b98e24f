-- Every hourly sum with its lags, the series mean and a one-deviation band.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total FROM latest WHERE total IS NOT NULL
), sums AS (
    SELECT counter_id, grain, date_trunc(grain, ts)::TIMESTAMP AS ts, count(*) AS n, sum(total)::BIGINT AS total
    FROM (SELECT *, unnest(['hour']) AS grain FROM series) GROUP BY ALL
), slots AS (
    SELECT counter_id, grain, unnest(generate_series(min(ts), max(ts), ('1 ' || grain)::INTERVAL)) AS ts
    FROM sums GROUP BY counter_id, grain
), buckets AS (
    SELECT counter_id, grain, ts, coalesce(n, 0) AS n, coalesce(total, 0) AS total
    FROM slots LEFT JOIN sums USING (counter_id, grain, ts)
)
SELECT counter_id, ts AS hour_start, total AS hour_total, lag(total, 1) OVER in_time AS lag_1,
       lag(total, 24) OVER in_time AS lag_24, lag(total, 168) OVER in_time AS lag_168,
       avg(total) OVER whole AS series_mean, total - round_even(stddev_pop(total) OVER whole, 3) AS band_low,
       total + round_even(stddev_pop(total) OVER whole, 3) AS band_high
FROM buckets WINDOW in_time AS (PARTITION BY counter_id ORDER BY ts), whole AS (PARTITION BY counter_id)
