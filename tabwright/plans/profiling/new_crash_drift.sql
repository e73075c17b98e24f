-- Per variable: how the values of the new crash reports differ from those of the earlier crashes.
WITH reports AS (
    SELECT false AS is_new, * FROM crashes
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM new_crashes
),
cells AS (
    UNPIVOT (
        SELECT is_new, CAST(COLUMNS([
            'traffic_control_device', 'weather_condition', 'lighting_condition', 'first_crash_type',
            'trafficway_type', 'alignment', 'roadway_surface_cond', 'road_defect', 'prim_contributory_cause',
            'intersection_related_i', 'num_units', 'crash_hour', 'crash_day_of_week', 'crash_month'
        ]) AS VARCHAR)
        FROM reports
    ) ON COLUMNS(* EXCLUDE is_new) INTO NAME variable VALUE value
),
typed AS (
    SELECT *, variable = 'num_units' OR variable LIKE 'crash%' AS is_number FROM cells
),
moments AS (
    SELECT variable, is_number,
           count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
           avg(x) FILTER (NOT is_new) AS mean_old, avg(x) FILTER (is_new) AS mean_new,
           stddev_samp(x) FILTER (NOT is_new) AS std_old, stddev_samp(x) FILTER (is_new) AS std_new
    FROM (SELECT *, CASE WHEN is_number THEN CAST(value AS DOUBLE) END AS x FROM typed)
    GROUP BY ALL
),
counts AS (
    SELECT variable, value, count(*) FILTER (NOT is_new) AS in_old, count(*) FILTER (is_new) AS in_new
    FROM cells
    GROUP BY ALL
),
shifts AS (
    SELECT variable, is_number, n_old, n_new,
           sum(CASE WHEN in_old = 0 THEN in_new / n_new ELSE 0 END) AS unseen_share,
           sum(abs(in_old / n_old - in_new / n_new)) / 2 AS share_distance,
           abs((mean_new - mean_old) / nullif(mean_old, 0)) AS mean_shift,
           abs((mean_new - mean_old) / nullif(std_old, 0)) AS shift_in_std,
           abs((std_new - std_old) / nullif(std_old, 0)) AS std_shift
    FROM counts JOIN moments USING (variable)
    GROUP BY ALL
)
SELECT * EXCLUDE is_number, CASE WHEN is_number THEN coalesce(mean_shift > 0.1 OR std_shift > 0.2, false) END AS drift
FROM shifts
