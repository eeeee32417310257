-- The three highest-weighted document TF-IDF terms of every complete caption.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL), p AS (SELECT * FROM cp), tf AS (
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
)
SELECT pair_id, lang, rank, term, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY pair_id, lang ORDER BY weight DESC, term) AS rank FROM weights
) WHERE rank <= 3
