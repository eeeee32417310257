-- Cleaned caption texts shared by at least two current pairs, per language.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), c AS (
    SELECT pair_id, 'en' AS lang, lower(regexp_replace(regexp_replace(caption_en, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')) AS clean_text FROM cur WHERE caption_en IS NOT NULL
    UNION ALL
    SELECT pair_id, 'ar' AS lang, lower(regexp_replace(regexp_replace(caption_ar, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')) AS clean_text FROM cur WHERE caption_ar IS NOT NULL
)
SELECT lang, clean_text, count(*) AS pairs, min(pair_id) AS first_pair_id FROM c
WHERE clean_text <> '' GROUP BY ALL HAVING count(*) >= 2
