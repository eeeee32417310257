-- Per annotator and rule, the share of their current pairs that break it.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), r AS (
    SELECT pair_id, 'missing_en' AS reason FROM cur WHERE caption_en IS NULL
    UNION ALL SELECT pair_id, 'missing_ar' FROM cur WHERE caption_ar IS NULL
    UNION ALL SELECT pair_id, 'blank_en' FROM cur WHERE caption_en IS NOT NULL AND NOT regexp_matches(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
    UNION ALL SELECT pair_id, 'blank_ar' FROM cur WHERE caption_ar IS NOT NULL AND NOT regexp_matches(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]')
    UNION ALL SELECT pair_id, 'arabic_in_en' FROM cur WHERE regexp_matches(caption_en, '[\x{0600}-\x{06FF}]')
    UNION ALL SELECT pair_id, 'no_arabic_in_ar' FROM cur
        WHERE regexp_matches(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]') AND NOT regexp_matches(caption_ar, '[\x{0600}-\x{06FF}]')
    UNION ALL SELECT pair_id, 'too_long_en' FROM cur WHERE len(regexp_extract_all(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) > 200
    UNION ALL SELECT pair_id, 'too_long_ar' FROM cur WHERE len(regexp_extract_all(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) > 200
), broken AS (SELECT pair_id, reason FROM r UNION SELECT pair_id, 'any' FROM r),
pairs AS (SELECT annotator_id, count(*) AS pairs FROM cur WHERE annotator_id IS NOT NULL GROUP BY ALL),
failing AS (SELECT annotator_id, reason, count(*) AS failing FROM cur JOIN broken USING (pair_id) GROUP BY ALL),
reasons AS (SELECT unnest(['missing_en', 'missing_ar', 'blank_en', 'blank_ar', 'arabic_in_en', 'no_arabic_in_ar', 'too_long_en', 'too_long_ar', 'any']) AS reason)
SELECT annotator_id, handle, reason, pairs, coalesce(failing, 0) AS failing, coalesce(failing, 0) / pairs AS share
FROM pairs CROSS JOIN reasons LEFT JOIN failing USING (annotator_id, reason) LEFT JOIN annotators USING (annotator_id)
