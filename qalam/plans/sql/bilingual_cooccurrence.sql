-- For frequent English keywords, the five Arabic keywords most often in the same complete pair.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL),
clean AS (
    SELECT pair_id, 'en' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_en, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cp WHERE caption_en IS NOT NULL
    UNION ALL
    SELECT pair_id, 'ar' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_ar, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cp WHERE caption_ar IS NOT NULL
), kept AS (
    SELECT * FROM clean
    WHERE (lang = 'en' AND regexp_matches(word, '^[a-zA-Z]') AND word NOT IN ({EN_SHORT}))
       OR (lang = 'ar' AND regexp_matches(word, '^[\x{0621}-\x{064A}]') AND word NOT IN ({AR_PLUS}))
)
, w AS (SELECT DISTINCT pair_id, lang, word FROM kept),
en AS (SELECT pair_id, word AS word_en FROM w WHERE lang = 'en'),
ar AS (SELECT pair_id, word AS word_ar FROM w WHERE lang = 'ar'),
enp AS (SELECT word_en, count(*) AS en_pairs FROM en GROUP BY ALL HAVING count(*) >= 20),
co AS (SELECT word_en, word_ar, count(*) AS pairs FROM en JOIN ar USING (pair_id) WHERE word_en IN (SELECT word_en FROM enp) GROUP BY ALL)
SELECT word_en, rank, word_ar, pairs, en_pairs FROM (
    SELECT *, row_number() OVER (PARTITION BY word_en ORDER BY pairs DESC, word_ar) AS rank FROM co
) JOIN enp USING (word_en) WHERE rank <= 5
