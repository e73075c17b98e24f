-- Record counts at each calendar level and each level of the hierarchies.
WITH crash_levels AS (
    SELECT year(ts) AS year, quarter(ts) AS quarter, month(ts) AS month, isodow(ts) - 1 AS weekday, crash_hour AS hour,
           crash_type, most_severe_injury, prim_contributory_cause
    FROM (SELECT *, try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM crashes)
), flight_levels AS (
    SELECT quarter(flight_date) AS quarter, month(flight_date) AS month, day(flight_date) AS day,
           origin_state_name, origin_city_name
    FROM flights
), levels AS (
    SELECT 'crashes' AS dataset, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM crash_levels)
    UNPIVOT (level_value FOR level_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'flights', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM flight_levels)
    UNPIVOT (level_value FOR level_name IN (COLUMNS(*)))
)
SELECT dataset, level_name, level_value, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, level_name) AS share
FROM levels GROUP BY dataset, level_name, level_value
