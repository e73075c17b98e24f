-- Sorted and first-seen codes of flight categories, and the names of their true indicators.
WITH cells AS (
    SELECT * FROM (SELECT flight_id, airline, origin_state_name, diverted::VARCHAR AS diverted FROM flights)
    UNPIVOT (v FOR variable IN (airline, origin_state_name, diverted))
    QUALIFY count(DISTINCT v) OVER (PARTITION BY variable) != 2 OR v > min(v) OVER (PARTITION BY variable)
), active AS (
    SELECT flight_id,
           list(variable || '_' || v ORDER BY list_position(['airline', 'origin_state_name', 'diverted'], variable))
               AS names
    FROM cells GROUP BY flight_id
), tails AS (
    SELECT tail_number, row_number() OVER (ORDER BY min(flight_id)) - 1 AS code
    FROM flights WHERE tail_number IS NOT NULL GROUP BY tail_number
)
SELECT flight_id,
       if(airline IS NULL, -1, dense_rank() OVER (ORDER BY airline NULLS LAST) - 1)::INTEGER AS airline_code,
       if(origin IS NULL, -1, dense_rank() OVER (ORDER BY origin NULLS LAST) - 1)::INTEGER AS origin_code,
       coalesce(code, -1)::INTEGER AS tail_code, coalesce(names, []) AS indicators
FROM flights LEFT JOIN tails USING (tail_number) LEFT JOIN active USING (flight_id)
