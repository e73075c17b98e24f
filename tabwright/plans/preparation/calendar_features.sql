-- The calendar parts of each crash, and cyclic encodings over the observed maxima.
WITH angles AS (
    SELECT crash_id, try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') AS crash_ts,
           2 * pi() * crash_hour / nullif(max(crash_hour) OVER (), 0) AS hour_angle,
           2 * pi() * crash_day_of_week / nullif(max(crash_day_of_week) OVER (), 0) AS day_angle,
           2 * pi() * crash_month / nullif(max(crash_month) OVER (), 0) AS month_angle
    FROM crashes
)
SELECT crash_id, crash_ts, year(crash_ts)::INTEGER AS date_year, quarter(crash_ts)::INTEGER AS date_quarter,
       month(crash_ts)::INTEGER AS date_month, day(crash_ts)::INTEGER AS date_day,
       (isodow(crash_ts) - 1)::INTEGER AS date_weekday,
       round(sin(hour_angle), 3) + 0 AS crash_hour_sin,
       round(cos(hour_angle), 3) + 0 AS crash_hour_cos,
       round(sin(day_angle), 3) + 0 AS crash_day_of_week_sin,
       round(cos(day_angle), 3) + 0 AS crash_day_of_week_cos,
       round(sin(month_angle), 3) + 0 AS crash_month_sin,
       round(cos(month_angle), 3) + 0 AS crash_month_cos
FROM angles
