WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 30
), lang_rates AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS lang_rate FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, lang_rate, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN lang_rates USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), rates AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS rate FROM counts
), distances AS (
    SELECT lang, ours.source, theirs.source AS peer, sum(abs(ours.rate - theirs.rate)) AS distance
    FROM rates AS ours JOIN rates AS theirs USING (lang, term) GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, peer AS item, coalesce(distance, 0) AS value
    FROM sources JOIN (SELECT lang, source AS peer FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, peer)
    WHERE source != peer
    UNION ALL
    SELECT lang, source, 'term', term, rate - lang_rate FROM rates WHERE n > 0 AND rate > lang_rate
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
