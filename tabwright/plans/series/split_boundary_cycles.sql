-- Up to seven whole daily cycles on each side of every series' Train and Test boundary.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total,
           row_number() OVER (PARTITION BY counter_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY counter_id) AS n, n * 9 // 10 AS n_train,
           if(i < n_train, 'Train', 'Test') AS set_tag
    FROM latest WHERE total IS NOT NULL
), taken AS (
    SELECT * FROM series
    WHERE i >= n_train - 96 * least(7, n_train // 96) AND i < n_train + 96 * least(7, (n - n_train) // 96)
)
SELECT counter_id, set_tag, ((row_number() OVER in_set - 1) // 96 + 1)::INTEGER AS cycle_no,
       ((row_number() OVER in_set - 1) % 96)::INTEGER AS slot, ts, total
FROM taken WINDOW in_set AS (PARTITION BY counter_id, set_tag ORDER BY ts)
