-- Every flight feature value under min-max and standard scaling by Train.
WITH cells AS (
    SELECT case_id, set_tag, cancelled AS label, feature, feature_no, x
    FROM flight_features UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (case_id, set_tag, cancelled))))
    JOIN (
        SELECT column_name AS feature, CAST(row_number() OVER () AS INTEGER) AS feature_no
        FROM (DESCRIBE flight_features) WHERE column_type = 'DOUBLE'
    ) USING (feature)
), stats AS (
    SELECT feature, min(x) AS low, max(x) AS high, avg(x) AS mean, stddev_pop(x) AS std
    FROM cells WHERE set_tag = 'Train' GROUP BY feature
)
SELECT case_id, feature, set_tag, (x - low) / if(low = high, 1, high - low) AS minmax_value,
       (x - mean) / if(low = high, 1, std) AS standard_value
FROM cells LEFT JOIN stats USING (feature)
