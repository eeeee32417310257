-- Complete pairs whose Arabic-to-English word-count ratio is below 0.25 or above 4.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL), w AS (SELECT pair_id, len(regexp_extract_all(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INTEGER AS en_words, len(regexp_extract_all(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INTEGER AS ar_words FROM cp)
SELECT pair_id, en_words, ar_words, ar_words / en_words AS ratio FROM w
WHERE en_words >= 1 AND ar_words >= 1 AND (ar_words / en_words < 0.25 OR ar_words / en_words > 4)
