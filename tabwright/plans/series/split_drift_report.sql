-- The Train and Test summaries of every series, and how far they differ.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total,
           row_number() OVER (PARTITION BY counter_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY counter_id) AS n, n * 9 // 10 AS n_train,
           if(i < n_train, 'Train', 'Test') AS set_tag
    FROM latest WHERE total IS NOT NULL
), parts AS (
    SELECT counter_id, set_tag, count(*) AS size, avg(total) AS mean, stddev_samp(total) AS std,
           min(total) AS low, max(total) AS high
    FROM series GROUP BY ALL HAVING size >= 2
)
SELECT counter_id, a.size AS n_train, b.size AS n_test, a.mean AS train_mean, a.std AS train_std, b.mean AS test_mean,
       b.std AS test_std, a.low AS train_min, a.high AS train_max, b.low AS test_min, b.high AS test_max,
       abs(b.mean - a.mean) / nullif(abs(a.mean), 0) AS mean_shift, abs(b.std - a.std) / nullif(a.std, 0) AS std_shift,
       coalesce(mean_shift > 0.1, a.mean != b.mean) AS mean_drift,
       coalesce(std_shift > 0.2, a.std != b.std) AS std_drift
FROM parts a JOIN parts b USING (counter_id) WHERE a.set_tag = 'Train' AND b.set_tag = 'Test'
