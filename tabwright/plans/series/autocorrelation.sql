-- The autocorrelation of every series at three grains and lags 0 to 10.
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
), centred AS (
    SELECT counter_id, grain, row_number() OVER (whole ORDER BY ts) AS i, count(*) OVER whole AS n,
           x - avg(x) OVER whole AS d
    FROM numbers WINDOW whole AS (PARTITION BY counter_id, grain)
), products AS (
    SELECT a.counter_id, a.grain, lag_no, a.n, sum(a.d * b.d) AS product
    FROM (SELECT *, unnest(range(11))::INTEGER AS lag_no FROM centred) a
    JOIN centred b ON a.counter_id = b.counter_id AND a.grain = b.grain AND a.i - lag_no = b.i GROUP BY ALL
)
SELECT counter_id, grain, lag_no, n,
       product / nullif(first(product) OVER (PARTITION BY counter_id, grain ORDER BY lag_no), 0) AS acf
FROM products
