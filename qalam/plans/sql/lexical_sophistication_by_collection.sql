-- lexical_sophistication fitted inside each collection.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL), toks AS (
    SELECT collection_id, pair_id, 'en' AS lang, unnest(string_split_regex(regexp_replace(lower(caption_en), '[\t-\r ]+\z', ''), '[\t-\r ]')) AS term
    FROM cp WHERE NOT regexp_full_match(caption_en, '[\t-\r ]+')
    UNION ALL
    SELECT collection_id, pair_id, 'ar' AS lang, unnest(string_split_regex(regexp_replace(lower(caption_ar), '[\t-\r ]+\z', ''), '[\t-\r ]')) AS term
    FROM cp WHERE NOT regexp_full_match(caption_ar, '[\t-\r ]+')
), kept AS (
    SELECT * FROM toks
    WHERE NOT ((lang = 'en' AND lower(term) IN ({EN_LONG})) OR (lang = 'ar' AND lower(term) IN ({AR_BASE})))
), tf AS (
    SELECT collection_id, pair_id, lang, term, count(*) AS tf FROM kept GROUP BY ALL
), stats AS (
    SELECT collection_id, lang, term, sum(tf) AS corpus_freq, count(*) AS doc_freq FROM tf GROUP BY ALL
), n AS (SELECT collection_id, count(*) AS n FROM cp GROUP BY ALL),
vocab AS (
    SELECT collection_id, lang, term, (rank - 1)::INTEGER AS term_index, corpus_freq, doc_freq, ln((n + 1) / (doc_freq + 1)) AS idf, n
    FROM (SELECT *, row_number() OVER (PARTITION BY collection_id, lang ORDER BY corpus_freq DESC, term) AS rank FROM stats) JOIN n USING (collection_id)
    WHERE rank <= 1000
), m AS (
    SELECT collection_id, lang, sum(corpus_freq * idf) / (max(n) * count(*)) AS v FROM vocab GROUP BY ALL
)
SELECT n.collection_id, n.n AS pairs,
       (SELECT v FROM m WHERE m.collection_id = n.collection_id AND lang = 'en') AS avg_tfidf_en,
       (SELECT v FROM m WHERE m.collection_id = n.collection_id AND lang = 'ar') AS avg_tfidf_ar
FROM n
