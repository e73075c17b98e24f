-- The numbers of every flight's airline, aircraft, route and service among those of the earlier flights.
WITH records AS (
    SELECT 'flights' AS dataset, flight_id AS record_id, airline, tail_number, origin, dest, crs_dep_time FROM flights
    UNION ALL
    SELECT 'new_flights', filing_id, airline, tail_number, origin, dest, crs_dep_time FROM new_flights
), cells AS (
    SELECT dataset, record_id, 0 AS variable, airline AS a, '' AS b, '' AS c, 0 AS d FROM records
    UNION ALL SELECT dataset, record_id, 1, tail_number, '', '', 0 FROM records
    UNION ALL SELECT dataset, record_id, 2, origin, dest, '', 0 FROM records
    UNION ALL SELECT dataset, record_id, 3, airline, origin, dest, crs_dep_time FROM records
), levels AS (
    SELECT variable, a, b, c, d FROM cells WHERE dataset = 'flights' AND a || b || c || d IS NOT NULL
    GROUP BY variable, a, b, c, d
    QUALIFY count(*) OVER (PARTITION BY variable) != 2
        OR row_number() OVER (PARTITION BY variable ORDER BY a, b, c, d) > 1
), numbered AS (
    SELECT *, (row_number() OVER (ORDER BY variable, a, b, c, d) - 1)::INTEGER AS place FROM levels
)
SELECT dataset, record_id, (SELECT count(*) FROM levels)::INTEGER AS n_indicators,
       coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS positions
FROM cells LEFT JOIN numbered USING (variable, a, b, c, d)
GROUP BY dataset, record_id
