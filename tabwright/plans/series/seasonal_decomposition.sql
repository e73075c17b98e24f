-- The trend, daily season and residual of every hourly series of two days or more.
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
), trends AS (
    SELECT counter_id, ts AS hour_start, total AS observed, hour(ts) AS phase,
           (sum(total) OVER (in_time ROWS BETWEEN 11 PRECEDING AND 11 FOLLOWING)
               + (lag(total, 12) OVER in_time + lead(total, 12) OVER in_time) / 2) / 24 AS trend
    FROM buckets WINDOW in_time AS (PARTITION BY counter_id ORDER BY ts)
    QUALIFY count(*) OVER (PARTITION BY counter_id) >= 48
), seasons AS (
    SELECT counter_id, phase,
           avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY counter_id) AS seasonal
    FROM trends GROUP BY counter_id, phase
)
SELECT counter_id, hour_start, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trends JOIN seasons USING (counter_id, phase)
