-- Each line of the count sheets once, with its rebuilt time and its place in time order.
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
)
SELECT sheet_id, row_no, status, ts,
       CASE WHEN status = 'ok' THEN
           (row_number() OVER (PARTITION BY sheet_id, status ORDER BY ts, row_no) - 1)::INTEGER
       END AS seq_no,
       total, car_count, bike_count, bus_count, truck_count
FROM lines
