-- Every counter's daily errors of the previous-value forecast.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total FROM latest WHERE total IS NOT NULL
), errors AS (
    SELECT counter_id, ts, abs(total - lag(total) OVER (PARTITION BY counter_id ORDER BY ts)) AS e FROM series
)
SELECT counter_id, ts::DATE AS reading_date, count(*) AS n, avg(e) AS mae, sqrt(avg(e * e)) AS rmse,
       max(e) AS max_abs_error
FROM errors WHERE e IS NOT NULL GROUP BY ALL
