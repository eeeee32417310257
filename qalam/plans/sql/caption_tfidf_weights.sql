-- Unnormalised TF-IDF weight per caption and vocabulary term present.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL), toks AS (
    SELECT pair_id, 'en' AS lang, unnest(string_split_regex(regexp_replace(lower(caption_en), '[\t-\r ]+\z', ''), '[\t-\r ]')) AS term
    FROM cp WHERE NOT regexp_full_match(caption_en, '[\t-\r ]+')
    UNION ALL
    SELECT pair_id, 'ar' AS lang, unnest(string_split_regex(regexp_replace(lower(caption_ar), '[\t-\r ]+\z', ''), '[\t-\r ]')) AS term
    FROM cp WHERE NOT regexp_full_match(caption_ar, '[\t-\r ]+')
), kept AS (
    SELECT * FROM toks
    WHERE NOT ((lang = 'en' AND lower(term) IN ({EN_LONG})) OR (lang = 'ar' AND lower(term) IN ({AR_BASE})))
), tf AS (
    SELECT pair_id, lang, term, count(*) AS tf FROM kept GROUP BY ALL
), stats AS (
    SELECT lang, term, sum(tf) AS corpus_freq, count(*) AS doc_freq FROM tf GROUP BY ALL
), n AS (SELECT count(*) AS n FROM cp),
vocab AS (
    SELECT lang, term, (rank - 1)::INTEGER AS term_index, corpus_freq, doc_freq, ln((n + 1) / (doc_freq + 1)) AS idf, n
    FROM (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY corpus_freq DESC, term) AS rank FROM stats), n
    WHERE rank <= 1000
)
SELECT tf.pair_id, tf.lang, tf.term, tf.tf, tf.tf * vocab.idf AS weight FROM tf JOIN vocab USING (lang, term)
