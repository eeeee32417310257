-- Per current pair: space-piece and whitespace-word counts of both captions.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
)
SELECT pair_id,
       len(string_split(caption_en, ' '))::INTEGER AS en_space_count,
       len(string_split(caption_ar, ' '))::INTEGER AS ar_space_count,
       len(regexp_extract_all(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INTEGER AS en_word_count,
       len(regexp_extract_all(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]+'))::INTEGER AS ar_word_count
FROM cur
