-- Histograms of the unit and injury counts, with a bin per integer where few values occur.
WITH numbers AS (
    SELECT crash_id, variable, CASE WHEN isfinite(x) THEN x END AS x
    FROM (SELECT crash_id, CAST(COLUMNS([
        'num_units', 'injuries_total', 'injuries_fatal', 'injuries_incapacitating', 'injuries_non_incapacitating',
        'injuries_reported_not_evident', 'injuries_no_indication'
    ]) AS DOUBLE) FROM crashes)
    UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (crash_id))))
), ranges AS (
    SELECT variable, count(DISTINCT x) < 50 AS unit, min(x) AS low, max(x) AS high
    FROM numbers WHERE x >= 0 GROUP BY variable
), counts AS (
    SELECT variable,
           CASE WHEN unit THEN floor(x + 0.5) ELSE least(floor(30 * (x - low) / (high - low)), 29) END AS bin_no,
           count(*) AS n
    FROM numbers JOIN ranges USING (variable) WHERE x >= 0 GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(CASE WHEN unit THEN floor(high + 0.5)::BIGINT + 1 ELSE 30 END)) AS bin_no FROM ranges
)
SELECT variable, bin_no::INTEGER AS bin_no,
       CASE WHEN unit THEN bin_no - 0.5 ELSE low + bin_no * (high - low) / 30 END AS bin_low,
       bin_low + CASE WHEN unit THEN 1 ELSE (high - low) / 30 END AS bin_high, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (variable, bin_no)
