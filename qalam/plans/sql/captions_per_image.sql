-- Per image in either table: current pairs, complete pairs and presence in the image table.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), c AS (
    SELECT image_id, count(*) AS pairs,
           count(*) FILTER (WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL) AS complete_pairs
    FROM cur GROUP BY ALL
)
SELECT coalesce(c.image_id, i.image_id) AS image_id, coalesce(c.pairs, 0) AS pairs,
       coalesce(c.complete_pairs, 0) AS complete_pairs, i.image_id IS NOT NULL AS in_images
FROM c FULL OUTER JOIN images i ON c.image_id = i.image_id
