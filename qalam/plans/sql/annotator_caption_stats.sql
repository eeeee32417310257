-- Per annotator: pairs, complete pairs, mean caption lengths and profile.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), s AS (
    SELECT annotator_id, count(*) AS pairs,
           count(*) FILTER (WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL) AS complete_pairs,
           avg(len(regexp_extract_all(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))) AS avg_length_en, avg(len(regexp_extract_all(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))) AS avg_length_ar
    FROM cur WHERE annotator_id IS NOT NULL GROUP BY ALL
)
SELECT s.annotator_id, a.kind, a.native_language, s.pairs, s.complete_pairs, s.avg_length_en, s.avg_length_ar
FROM s LEFT JOIN annotators a USING (annotator_id)
