-- Per collection: pairs, missing and blank captions per language, complete pairs.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
)
SELECT collection_id, count(*) AS pairs,
       count(*) FILTER (WHERE caption_en IS NULL) AS missing_en,
       count(*) FILTER (WHERE caption_en IS NOT NULL AND NOT regexp_matches(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]')) AS blank_en,
       count(*) FILTER (WHERE caption_ar IS NULL) AS missing_ar,
       count(*) FILTER (WHERE caption_ar IS NOT NULL AND NOT regexp_matches(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]')) AS blank_ar,
       count(*) FILTER (WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL) AS complete
FROM cur GROUP BY ALL
