-- Every flight feature value beside its two treatments, by the Train mean, deviation and median.
WITH cells AS (
    UNPIVOT flight_features ON COLUMNS(* EXCLUDE (case_id, set_tag, cancelled)) INTO NAME feature VALUE x
), fences AS (
    SELECT feature, avg(x) - 2 * stddev_samp(x) AS low, avg(x) + 2 * stddev_samp(x) AS high,
           quantile_cont(x, 0.5) AS middle
    FROM cells WHERE set_tag = 'Train' GROUP BY feature
)
SELECT case_id, feature, set_tag, coalesce(x < low - 1e-9 OR x > high + 1e-9, false) AS is_outlier,
       IF(is_outlier, least(greatest(x, low), high), x) AS truncated_value, IF(is_outlier, middle, x) AS replaced_value
FROM cells LEFT JOIN fences USING (feature)
