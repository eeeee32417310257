-- Every distinct word-tokenizer term per language over complete pairs, numbered in code-point order.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL), t AS (
    SELECT DISTINCT 'en' AS lang, unnest(regexp_extract_all(lower(caption_en), '[\p{L}\p{N}_]{2,}')) AS term FROM cp
    UNION
    SELECT DISTINCT 'ar' AS lang, unnest(regexp_extract_all(lower(caption_ar), '[\p{L}\p{N}_]{2,}')) AS term FROM cp
)
SELECT lang, term, (row_number() OVER (PARTITION BY lang ORDER BY term) - 1)::INTEGER AS term_index FROM t
