-- The first and last five values of both sets of every series.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total,
           row_number() OVER (PARTITION BY counter_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY counter_id) AS n, n * 9 // 10 AS n_train,
           if(i < n_train, 'Train', 'Test') AS set_tag
    FROM latest WHERE total IS NOT NULL
), edges AS (
    SELECT *, unnest(['head', 'tail']) AS edge FROM series
)
SELECT counter_id, set_tag, edge,
       row_number() OVER (PARTITION BY counter_id, set_tag, edge ORDER BY if(edge = 'head', i, -i)) AS place, ts, total
FROM edges QUALIFY place <= 5
