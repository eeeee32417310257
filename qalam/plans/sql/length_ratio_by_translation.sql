-- Per translation method: pairs with words on both sides, mean Arabic/English word ratio, share of suspect ratios.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL),
w AS (
    SELECT translation, len(regexp_extract_all(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS en_words,
           len(regexp_extract_all(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS ar_words
    FROM cp
), r AS (SELECT translation, ar_words / en_words AS ratio FROM w WHERE en_words >= 1 AND ar_words >= 1)
SELECT translation, count(*) AS pairs, avg(ratio) AS mean_ratio,
       count(*) FILTER (WHERE ratio < 0.25 OR ratio > 4) / count(*) AS suspect_share
FROM r GROUP BY ALL
