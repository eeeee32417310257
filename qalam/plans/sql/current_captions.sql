-- The highest revision of every caption pair, all columns unchanged.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
)
SELECT pair_id, revision, image_id, collection_id, annotator_id, caption_en, caption_ar, translation, created_at, ingested_at FROM cur
