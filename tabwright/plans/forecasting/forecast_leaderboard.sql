-- The Test errors and ranks of the simple forecasters on every series.
WITH latest AS (
    SELECT * FROM counter_readings QUALIFY row_number() OVER (PARTITION BY counter_id, ts ORDER BY reading_id DESC) = 1
), series AS (
    SELECT counter_id, ts, total,
           row_number() OVER (PARTITION BY counter_id ORDER BY ts) - 1 AS i,
           count(*) OVER (PARTITION BY counter_id) AS n, n * 9 // 10 AS n_train,
           if(i < n_train, 'Train', 'Test') AS set_tag
    FROM latest WHERE total IS NOT NULL
), fits AS (
    SELECT counter_id, arg_max(total, i)::DOUBLE AS persistence, regr_slope(total, i) AS slope,
           regr_intercept(total, i) AS intercept, list(total::DOUBLE ORDER BY i) AS history
    FROM series WHERE set_tag = 'Train' AND n_train >= 2 GROUP BY counter_id
), models AS (
    SELECT counter_id, 'persistence' AS model, -2 AS place, persistence AS intercept, 0 AS slope FROM fits
    UNION ALL SELECT counter_id, 'linear_trend', -1, intercept, slope FROM fits
    UNION ALL SELECT counter_id, 'ses_' || alpha, alpha, list_reduce(history, lambda s, x: s + alpha * (x - s)), 0
    FROM (SELECT *, unnest([0.1, 0.2, 0.3, 0.5, 0.7, 0.9]) AS alpha FROM fits)
), errors AS (
    SELECT counter_id, model, place, total, abs(total - (intercept + slope * i)) AS e
    FROM series JOIN models USING (counter_id) WHERE set_tag = 'Test'
)
SELECT counter_id, model, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(e) AS mae,
       1 - mse / nullif(var_pop(total), 0) AS r2, avg(e / greatest(abs(total), pow(2, -52))) AS mape,
       avg(100 * e / nullif(abs(total), 0)) AS mape_pct_nonzero,
       (row_number() OVER (PARTITION BY counter_id ORDER BY round(avg(e), 6), place))::INTEGER AS mae_rank
FROM errors GROUP BY counter_id, model, place
