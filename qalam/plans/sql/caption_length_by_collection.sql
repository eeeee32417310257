-- Mean whitespace word counts per language for each collection of complete pairs.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL)
SELECT cp.collection_id, c.name, count(*) AS pairs, avg(len(regexp_extract_all(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))) AS avg_length_en, avg(len(regexp_extract_all(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))) AS avg_length_ar
FROM cp LEFT JOIN collections c USING (collection_id) GROUP BY ALL
