-- Images with fewer complete current pairs than their collection's caption target.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL), done AS (SELECT image_id, count(*) AS n FROM cp GROUP BY ALL)
SELECT i.image_id, i.collection_id, c.captions_per_image AS target, coalesce(d.n, 0) AS complete_pairs
FROM images i JOIN collections c USING (collection_id) LEFT JOIN done d USING (image_id)
WHERE c.captions_per_image IS NOT NULL AND coalesce(d.n, 0) < c.captions_per_image
