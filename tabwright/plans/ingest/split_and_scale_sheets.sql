-- Each sheet's totals, split 90 to 10 in time and standardised by the Train part.
WITH months AS (
    SELECT DISTINCT *, CASE WHEN row_no <= 2111 THEN DATE '2023-12-01' WHEN row_no <= 5087 THEN DATE '2024-01-01'
                            ELSE DATE '2024-02-01' END AS first_day
    FROM count_sheets
), lines AS (
    SELECT *,
           CASE WHEN NOT coalesce(day_of_month BETWEEN 1 AND day(last_day(first_day)), false) THEN 'bad_day'
                WHEN regexp_full_match(clock_text, '(0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]') THEN 'ok'
                ELSE 'bad_clock' END AS status,
           CASE WHEN status = 'ok' THEN try_strptime(
               strftime(first_day, '%Y-%m-') || day_of_month || ' ' || upper(clock_text), '%Y-%m-%d %I:%M:%S %p'
           ) END AS ts
    FROM months
), tagged AS (
    SELECT sheet_id, row_no, ts,
           CASE WHEN row_number() OVER (sheet ORDER BY ts, row_no) <= count(*) OVER sheet * 9 // 10
                THEN 'Train' ELSE 'Test' END AS set_tag,
           total
    FROM lines WHERE status = 'ok' AND total IS NOT NULL
    WINDOW sheet AS (PARTITION BY sheet_id)
), scalers AS (
    SELECT sheet_id, avg(total) AS train_mean, stddev_pop(total) AS train_std
    FROM tagged WHERE set_tag = 'Train' GROUP BY sheet_id
)
SELECT *, (total - train_mean) / CASE WHEN train_std = 0 THEN 1 ELSE train_std END AS scaled_total
FROM tagged LEFT JOIN scalers USING (sheet_id)
