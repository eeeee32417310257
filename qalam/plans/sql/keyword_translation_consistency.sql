-- Each English keyword's most frequent Arabic companion, and its share in human and machine translations.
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
),
w AS (SELECT DISTINCT pair_id, lang, word FROM kept),
en AS (SELECT pair_id, translation, word AS word_en FROM w JOIN cp USING (pair_id) WHERE lang = 'en'),
ar AS (SELECT pair_id, word AS word_ar FROM w WHERE lang = 'ar'),
totals AS (
    SELECT word_en, count(*) AS pairs, count(*) FILTER (translation = 'human') AS human_pairs,
           count(*) FILTER (translation = 'machine') AS machine_pairs
    FROM en GROUP BY ALL
), best AS (
    SELECT word_en, word_ar, count(*) AS n, count(*) FILTER (translation = 'human') AS human_matches,
           count(*) FILTER (translation = 'machine') AS machine_matches
    FROM en JOIN ar USING (pair_id) GROUP BY word_en, word_ar
    QUALIFY row_number() OVER (PARTITION BY word_en ORDER BY n DESC, word_ar) = 1
)
SELECT word_en, word_ar, pairs, human_pairs, human_matches, human_matches / nullif(human_pairs, 0) AS human_share,
       machine_pairs, machine_matches, machine_matches / nullif(machine_pairs, 0) AS machine_share
FROM totals JOIN best USING (word_en)
