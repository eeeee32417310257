-- New cleaned words per month and the running vocabulary size per language (stop words kept).
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), clean AS (
    SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, 'en' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_en, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_en IS NOT NULL
    UNION ALL
    SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, 'ar' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_ar, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_ar IS NOT NULL
), kept AS (
    SELECT * FROM clean
    WHERE (lang = 'en' AND regexp_matches(word, '^[a-zA-Z]'))
       OR (lang = 'ar' AND regexp_matches(word, '^[\x{0621}-\x{064A}]'))
)
, active AS (SELECT DISTINCT month, lang FROM kept),
firsts AS (SELECT lang, word, min(month) AS month FROM kept GROUP BY ALL),
new AS (SELECT month, lang, count(*) AS new_words FROM firsts GROUP BY ALL)
SELECT a.month, a.lang, coalesce(n.new_words, 0) AS new_words,
       sum(coalesce(n.new_words, 0)) OVER (PARTITION BY a.lang ORDER BY a.month) AS vocabulary
FROM active a LEFT JOIN new n USING (month, lang)
