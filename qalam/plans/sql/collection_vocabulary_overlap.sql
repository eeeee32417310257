-- Jaccard similarity of the keyword vocabularies of every two collections.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), clean AS (
    SELECT collection_id, 'en' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_en, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_en IS NOT NULL
    UNION ALL
    SELECT collection_id, 'ar' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_ar, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_ar IS NOT NULL
), kept AS (
    SELECT * FROM clean
    WHERE (lang = 'en' AND regexp_matches(word, '^[a-zA-Z]') AND word NOT IN ({EN_SHORT}))
       OR (lang = 'ar' AND regexp_matches(word, '^[\x{0621}-\x{064A}]') AND word NOT IN ({AR_PLUS}))
),
v AS (SELECT DISTINCT lang, collection_id, word FROM kept),
n AS (SELECT lang, collection_id, count(*) AS words FROM v GROUP BY ALL),
s AS (
    SELECT x.lang, x.collection_id AS collection_a, y.collection_id AS collection_b, count(*) AS shared
    FROM v x JOIN v y ON x.lang = y.lang AND x.word = y.word AND x.collection_id < y.collection_id GROUP BY ALL
)
SELECT a.lang, a.collection_id AS collection_a, b.collection_id AS collection_b, a.words AS words_a, b.words AS words_b,
       coalesce(s.shared, 0) AS shared, coalesce(s.shared, 0) / (a.words + b.words - coalesce(s.shared, 0)) AS jaccard
FROM n a JOIN n b ON a.lang = b.lang AND a.collection_id < b.collection_id
LEFT JOIN s ON s.lang = a.lang AND s.collection_a = a.collection_id AND s.collection_b = b.collection_id
