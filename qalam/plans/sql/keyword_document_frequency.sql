-- Top 10 cleaned keywords per language by the number of pairs using them.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), clean AS (
    SELECT pair_id, 'en' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_en, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_en IS NOT NULL
    UNION ALL
    SELECT pair_id, 'ar' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_ar, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_ar IS NOT NULL
), kept AS (
    SELECT * FROM clean
    WHERE (lang = 'en' AND regexp_matches(word, '^[a-zA-Z]') AND word NOT IN ({EN_SHORT}))
       OR (lang = 'ar' AND regexp_matches(word, '^[\x{0621}-\x{064A}]') AND word NOT IN ({AR_PLUS}))
)
, freq AS (SELECT lang, word, count(DISTINCT pair_id) AS pairs FROM kept GROUP BY ALL)
SELECT lang, word, pairs, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY pairs DESC, word) AS rank FROM freq
) WHERE rank <= 10
