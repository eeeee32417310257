-- Histogram of whitespace word counts per language over complete pairs.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL), l AS (
    SELECT 'en' AS lang, len(regexp_extract_all(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS length FROM cp UNION ALL SELECT 'ar' AS lang, len(regexp_extract_all(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS length FROM cp
)
SELECT lang, length::INTEGER AS length, count(*) AS captions FROM l GROUP BY ALL
