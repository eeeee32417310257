-- Current pairs naming an image missing from the image table.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
)
SELECT pair_id, image_id, collection_id FROM cur WHERE image_id NOT IN (SELECT image_id FROM images)
