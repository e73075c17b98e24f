-- Every series by hour and by day, empty buckets included.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total FROM latest WHERE total IS NOT NULL
), sums AS (
    SELECT counter_id, grain, date_trunc(grain, ts)::TIMESTAMP AS ts, count(*) AS n, sum(total)::BIGINT AS total
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM series) GROUP BY ALL
), slots AS (
    SELECT counter_id, grain, unnest(generate_series(min(ts), max(ts), ('1 ' || grain)::INTERVAL)) AS ts
    FROM sums GROUP BY counter_id, grain
), buckets AS (
    SELECT counter_id, grain, ts, coalesce(n, 0) AS n, coalesce(total, 0) AS total
    FROM slots LEFT JOIN sums USING (counter_id, grain, ts)
)
SELECT counter_id, grain, ts AS bucket_start, n, total AS total_sum, total / nullif(n, 0) AS total_mean FROM buckets
