-- A Gaussian kernel density of every counter's totals at 200 points.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total FROM latest WHERE total IS NOT NULL
), ranges AS (
    SELECT counter_id, min(total) AS low, max(total) AS high, stddev_samp(total) * pow(count(*), -0.2) AS bandwidth
    FROM series GROUP BY counter_id HAVING low < high
), points AS (
    SELECT *, low + point_no * (high - low) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM ranges)
)
SELECT counter_id, point_no, x, bandwidth,
       avg(exp(-0.5 * pow((x - total) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN series USING (counter_id) GROUP BY ALL
