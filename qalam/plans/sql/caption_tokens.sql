-- Every token of every current caption under each tokenizer with its 0-based position.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), c AS (
    SELECT pair_id, 'en' AS lang, caption_en AS text FROM cur WHERE caption_en IS NOT NULL
    UNION ALL SELECT pair_id, 'ar' AS lang, caption_ar AS text FROM cur WHERE caption_ar IS NOT NULL
), a AS (
    SELECT pair_id, lang, 'space' AS tokenizer, string_split(text, ' ') AS toks FROM c
    UNION ALL
    SELECT pair_id, lang, 'lower', CASE WHEN regexp_full_match(text, '[\t-\r ]+') THEN []::VARCHAR[]
        ELSE string_split_regex(regexp_replace(lower(text), '[\t-\r ]+\z', ''), '[\t-\r ]') END FROM c
    UNION ALL
    SELECT pair_id, lang, 'whitespace', regexp_extract_all(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') FROM c
    UNION ALL
    SELECT pair_id, lang, 'words', regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') FROM c
)
SELECT pair_id, lang, tokenizer, (i - 1)::INTEGER AS pos, toks[i] AS token
FROM a, range(1, len(toks) + 1) r(i)
