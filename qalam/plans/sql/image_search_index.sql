-- Occurrences and BM25 weight of every keyword in each image's captions.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), clean AS (
    SELECT image_id, 'en' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_en, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_en IS NOT NULL
    UNION ALL
    SELECT image_id, 'ar' AS lang, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(caption_ar, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM cur WHERE caption_ar IS NOT NULL
), kept AS (
    SELECT * FROM clean
    WHERE (lang = 'en' AND regexp_matches(word, '^[a-zA-Z]') AND word NOT IN ({EN_SHORT}))
       OR (lang = 'ar' AND regexp_matches(word, '^[\x{0621}-\x{064A}]') AND word NOT IN ({AR_PLUS}))
)
, counts AS (SELECT lang, word, image_id, count(*) AS frequency FROM kept GROUP BY lang, word, image_id)
, sized AS (
    SELECT *, sum(frequency) OVER (PARTITION BY lang, image_id) AS length, count(*) OVER (PARTITION BY lang, word) AS holding
    FROM counts
), sizes AS (
    SELECT lang, count(*) AS docs, avg(length) AS mean_length
    FROM (SELECT DISTINCT lang, image_id, length FROM sized) GROUP BY lang
)
SELECT lang, word, image_id, frequency,
       ln(1 + (docs - holding + 0.5) / (holding + 0.5)) * 2.2 * frequency
           / (frequency + 1.2 * (0.25 + 0.75 * length / mean_length)) AS weight
FROM sized JOIN sizes USING (lang)
