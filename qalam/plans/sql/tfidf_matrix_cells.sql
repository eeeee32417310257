-- Every cell of the sample's caption-by-term TF-IDF matrix, zeros included.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL), p AS (SELECT * FROM cp ORDER BY pair_id LIMIT 10), tf AS (
    SELECT pair_id, lang, term, count(*) AS tf FROM (
        SELECT pair_id, 'en' AS lang, unnest(regexp_extract_all(lower(caption_en), '[\p{L}\p{N}_]{2,}')) AS term FROM p
        UNION ALL
        SELECT pair_id, 'ar' AS lang, unnest(regexp_extract_all(lower(caption_ar), '[\p{L}\p{N}_]{2,}')) AS term FROM p
    ) GROUP BY ALL
), d AS (SELECT lang, term, count(*) AS df FROM tf GROUP BY ALL),
x AS (
    SELECT pair_id, lang, term, tf * (ln((n + 1) / (df + 1)) + 1) AS w
    FROM tf JOIN d USING (lang, term), (SELECT count(*) AS n FROM p)
), weights AS (
    SELECT pair_id, lang, term, w / sqrt(sum(w * w) OVER (PARTITION BY pair_id, lang)) AS weight FROM x
),
vocab AS (
    SELECT lang, term, (row_number() OVER (PARTITION BY lang ORDER BY term) - 1)::INTEGER AS term_index
    FROM (SELECT DISTINCT lang, term FROM weights)
), docs AS (SELECT pair_id, 'en' AS lang FROM p UNION ALL SELECT pair_id, 'ar' AS lang FROM p)
SELECT docs.pair_id, docs.lang, vocab.term_index, vocab.term, coalesce(w.weight, 0.0) AS weight
FROM docs JOIN vocab USING (lang) LEFT JOIN weights w ON w.pair_id = docs.pair_id AND w.lang = docs.lang AND w.term = vocab.term
