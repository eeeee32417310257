-- Top 10 cleaned Arabic keywords per translation method, with their share of the group.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), clean AS (
    SELECT translation, 'en' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_en, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_en IS NOT NULL
    UNION ALL
    SELECT translation, 'ar' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_ar, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_ar IS NOT NULL
), kept AS (
    SELECT * FROM clean
    WHERE (lang = 'en' AND regexp_matches(word, '^[a-zA-Z]') AND word NOT IN ({EN_SHORT}))
       OR (lang = 'ar' AND regexp_matches(word, '^[\x{0621}-\x{064A}]') AND word NOT IN ({AR_PLUS}))
)
, freq AS (SELECT translation, word, count(*) AS frequency FROM kept WHERE lang = 'ar' GROUP BY ALL),
tot AS (SELECT translation, sum(frequency) AS total FROM freq GROUP BY ALL)
SELECT f.translation, f.rank, f.word, f.frequency, f.frequency / t.total AS share FROM (
    SELECT *, row_number() OVER (PARTITION BY translation ORDER BY frequency DESC, word) AS rank FROM freq
) f JOIN tot t ON f.translation IS NOT DISTINCT FROM t.translation
WHERE f.rank <= 10
