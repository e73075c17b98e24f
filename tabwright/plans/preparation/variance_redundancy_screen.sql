-- The Train variance of each crash feature, and whether it repeats others.
WITH cells AS (
    SELECT case_id, set_tag, crash_type_enc AS label, feature, feature_no, x
    FROM crash_features UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (case_id, set_tag, crash_type_enc))))
    JOIN (
        SELECT column_name AS feature, CAST(row_number() OVER () AS INTEGER) AS feature_no
        FROM (DESCRIBE crash_features) WHERE column_type = 'DOUBLE'
    ) USING (feature)
), train AS (
    SELECT * FROM cells WHERE set_tag = 'Train'
), partners AS (
    SELECT a.feature, b.feature AS partner, b.feature_no < a.feature_no AS earlier, round(abs(corr(a.x, b.x)), 9) AS r
    FROM train a JOIN train b ON a.case_id = b.case_id AND a.feature != b.feature
    GROUP BY ALL HAVING isfinite(r) AND r >= 0.9
), counts AS (
    SELECT feature, count(*) AS n, bool_or(earlier AND r > 0.9) AS repeats FROM partners GROUP BY feature
)
SELECT feature, sample_variance, coalesce(sample_variance < 0.05, false) AS low_variance,
       coalesce(n, 0)::INTEGER AS n_partners,
       feature IN (SELECT partner FROM partners JOIN counts USING (feature) WHERE n > 1) AS redundant_group,
       coalesce(repeats, false) AS redundant_upper
FROM (SELECT feature, var_samp(x) AS sample_variance FROM train GROUP BY feature) LEFT JOIN counts USING (feature)
