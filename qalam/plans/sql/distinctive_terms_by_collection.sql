-- Top 10 cleaned keywords per collection and language by TF-IDF over collections.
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
)
, freq AS (SELECT collection_id, lang, word, count(*) AS frequency FROM kept GROUP BY ALL),
dfreq AS (SELECT lang, word, count(*) AS df FROM freq GROUP BY ALL),
docs AS (SELECT lang, count(DISTINCT collection_id) AS c FROM freq GROUP BY ALL),
scored AS (
    SELECT f.*, f.frequency * ln((d.c + 1) / (w.df + 1)) AS score
    FROM freq f JOIN dfreq w USING (lang, word) JOIN docs d USING (lang)
)
SELECT s.collection_id, c.name, s.lang, s.rank, s.word, s.frequency, s.score FROM (
    SELECT *, row_number() OVER (PARTITION BY collection_id, lang ORDER BY round(score, 9) DESC, word) AS rank FROM scored
) s LEFT JOIN collections c USING (collection_id) WHERE s.rank <= 10
