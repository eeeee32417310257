-- Mean number of single-space pieces per caption and language over complete pairs.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL)
SELECT avg(len(string_split(caption_en, ' '))) AS avg_length_en, avg(len(string_split(caption_ar, ' '))) AS avg_length_ar FROM cp
