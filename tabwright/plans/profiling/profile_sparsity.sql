-- Complete crashes per class and cell of a 20 by 20 grid over each pair of numeric columns.
WITH numbers AS (
    SELECT crash_id, crash_type, variable, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT crash_id, crash_type, CAST(COLUMNS([
        'num_units', 'injuries_total', 'injuries_fatal', 'injuries_incapacitating', 'injuries_non_incapacitating',
        'injuries_reported_not_evident', 'injuries_no_indication', 'crash_hour', 'crash_day_of_week', 'crash_month'
    ]) AS DOUBLE) FROM crashes)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (crash_id, crash_type))))
), complete AS (
    SELECT * FROM numbers WHERE crash_type IS NOT NULL QUALIFY count(x) OVER (PARTITION BY crash_id) = 10
), binned AS (
    SELECT crash_id, crash_type, variable,
           CASE WHEN low = high THEN 0 ELSE least(floor(20 * (x - low) / (high - low)), 19) END::INTEGER AS bin
    FROM complete JOIN (SELECT variable, min(x) AS low, max(x) AS high FROM complete GROUP BY ALL) USING (variable)
), cells AS (
    SELECT a.variable AS var_x, b.variable AS var_y, a.bin AS bin_x, b.bin AS bin_y, a.crash_type, count(*) AS n
    FROM binned a JOIN binned b ON a.crash_id = b.crash_id AND a.variable < b.variable GROUP BY ALL
)
SELECT *, count(DISTINCT 20 * bin_x + bin_y) OVER (PARTITION BY var_x, var_y) / 400 AS occupied_share FROM cells
