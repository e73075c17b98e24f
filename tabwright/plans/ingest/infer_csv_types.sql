-- The narrowest type that fits all values of each column of each export.
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') THEN [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"|[^",]*))', 1)
    ] END AS fields
    FROM flight_csv WHERE line_text != ''
), cells AS (
    SELECT line_id, file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS column_no,
           unnest(fields) AS v
    FROM lines
), headers AS (
    SELECT file_name, width, column_no, coalesce(v, '') AS column_name FROM cells
    WHERE line_id IN (SELECT min(line_id) FROM flight_csv WHERE line_no = 0 GROUP BY file_name)
)
SELECT file_name, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(v) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)
                FILTER (v IS NOT NULL) THEN 'integer'
            WHEN bool_and(regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false)) FILTER (v IS NOT NULL) THEN 'double'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL)
                FILTER (v IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(v) AS n_values, count(line_id) - count(v) AS n_empty
FROM headers LEFT JOIN (SELECT * FROM cells WHERE line_no != 0) USING (file_name, width, column_no)
GROUP BY file_name, column_no, column_name
