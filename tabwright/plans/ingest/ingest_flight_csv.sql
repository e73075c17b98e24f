-- Every data line of the exports with its status and, if it fits the schema, its typed fields.
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') THEN [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"|[^",]*))', 1)
    ] END AS fields
    FROM flight_csv WHERE line_text != ''
), misfits AS (
    SELECT DISTINCT line_id, true AS misfit
    FROM (SELECT line_id, unnest(fields) AS v, generate_subscripts(fields, 1) AS i FROM lines)
    WHERE v IS NOT NULL AND NOT CASE
        WHEN i = 1 THEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL
        WHEN i <= 5 THEN true
        WHEN i = 6 THEN lower(v) IN ('true', 'false')
        WHEN i <= 8 THEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL
        ELSE regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false)
    END
), judged AS (
    SELECT line_id, file_name,
           CASE WHEN len(fields) IS DISTINCT FROM 11 THEN 'bad_shape'
                WHEN misfit THEN 'bad_value' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields END AS f
    FROM lines LEFT JOIN misfits USING (line_id) WHERE line_no != 0
)
SELECT line_id, file_name, status, f[1]::DATE AS flight_date, f[2] AS airline, f[3] AS origin, f[4] AS dest,
       f[5] AS origin_city_name, f[6]::BOOLEAN AS cancelled, f[7]::INTEGER AS crs_dep_time,
       f[8]::INTEGER AS crs_arr_time, f[9]::DOUBLE AS crs_elapsed_time, f[10]::DOUBLE AS distance,
       f[11]::DOUBLE AS dep_delay
FROM judged
