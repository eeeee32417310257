-- Current captions per caption column by dominant script.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), t AS (
    SELECT 'caption_en' AS source_column, caption_en AS text FROM cur WHERE caption_en IS NOT NULL
    UNION ALL SELECT 'caption_ar', caption_ar FROM cur WHERE caption_ar IS NOT NULL
), c AS (
    SELECT source_column,
           regexp_matches(text, '\p{Latin}') AS has_latin,
           len(list_filter(regexp_extract_all(text, '[\x{0600}-\x{06FF}]'), lambda ch: regexp_matches(ch, '^\p{L}$'))) > 0 AS has_arabic
    FROM t
)
SELECT source_column,
       CASE WHEN NOT has_latin AND NOT has_arabic THEN 'none' WHEN NOT has_arabic THEN 'latin'
            WHEN NOT has_latin THEN 'arabic' ELSE 'mixed' END AS script,
       count(*) AS captions
FROM c GROUP BY ALL
