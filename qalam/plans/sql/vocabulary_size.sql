-- Tokens and distinct token strings per language and tokenizer.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), c AS (
    SELECT 'en' AS lang, caption_en AS text FROM cur WHERE caption_en IS NOT NULL
    UNION ALL SELECT 'ar' AS lang, caption_ar AS text FROM cur WHERE caption_ar IS NOT NULL
), t AS (
    SELECT lang, 'space' AS tokenizer, unnest(string_split(text, ' ')) AS token FROM c
    UNION ALL
    SELECT lang, 'lower', unnest(string_split_regex(regexp_replace(lower(text), '[\t-\r ]+\z', ''), '[\t-\r ]')) FROM c
    WHERE NOT regexp_full_match(text, '[\t-\r ]+')
    UNION ALL
    SELECT lang, 'whitespace', unnest(regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) FROM c
    UNION ALL
    SELECT lang, 'words', unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) FROM c
    UNION ALL
    SELECT lang, 'clean', unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(text, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) FROM c
), k AS (
    SELECT * FROM t WHERE tokenizer <> 'clean'
       OR (lang = 'en' AND regexp_matches(token, '^[a-zA-Z]'))
       OR (lang = 'ar' AND regexp_matches(token, '^[\x{0621}-\x{064A}]'))
)
SELECT lang, tokenizer, count(*) AS tokens, count(DISTINCT token) AS distinct_words FROM k GROUP BY ALL
