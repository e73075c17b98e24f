-- The summary, box plot and histogram of every series at three grains.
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
), numbers AS (
    SELECT counter_id, grain, ts, total::DOUBLE AS x FROM buckets
    UNION ALL SELECT counter_id, 'original', ts, total FROM series
), summary AS (
    SELECT counter_id, grain, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM numbers GROUP BY ALL
), boxes AS (
    SELECT summary.*,
           min(x) FILTER (x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
           max(x) FILTER (x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
           count(*) FILTER (NOT x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers,
           list(if(min_value = max_value, 15, least(floor(30 * (x - min_value) / (max_value - min_value)), 29))) AS bins
    FROM summary JOIN numbers USING (counter_id, grain) GROUP BY ALL
)
SELECT * EXCLUDE (bins), [len([b FOR b IN bins IF b = k]) FOR k IN range(30)] AS bin_counts FROM boxes
