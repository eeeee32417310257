-- BLEU of machine and post-edited Arabic captions against the human ones of the same image.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), texts AS (
    SELECT pair_id, image_id, collection_id, translation, regexp_extract_all(lower(regexp_replace(regexp_replace(caption_ar, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS words
    FROM cur WHERE translation IN ('human', 'machine', 'post_edited')
), human AS (
    SELECT pair_id, image_id, words, len(words) AS length FROM texts WHERE translation = 'human' AND len(words) > 0
), candidate AS (
    SELECT pair_id, image_id, collection_id, translation, words, len(words) AS length FROM texts
    WHERE translation <> 'human' AND len(words) > 0 AND image_id IN (SELECT image_id FROM human)
), starts AS (SELECT n, unnest(range(1, 20000)) AS place FROM (VALUES (1), (2), (3), (4)) AS sizes(n)
), candidate_runs AS (
    SELECT pair_id, image_id, collection_id, translation, n, array_to_string(list_slice(words, place, place + n - 1), ' ') AS run, count(*) AS times
    FROM candidate JOIN starts ON place + n - 1 <= length GROUP BY ALL
), human_runs AS (
    SELECT image_id, n, run, max(times) AS most FROM (
        SELECT pair_id, image_id, n, array_to_string(list_slice(words, place, place + n - 1), ' ') AS run, count(*) AS times
        FROM human JOIN starts ON place + n - 1 <= length GROUP BY ALL
    ) GROUP BY ALL
), precisions AS (
    SELECT collection_id, translation, n, sum(least(times, coalesce(most, 0))) / sum(times) AS precision
    FROM candidate_runs LEFT JOIN human_runs USING (image_id, n, run) GROUP BY ALL
), closest AS (
    SELECT c.pair_id, c.collection_id, c.translation, c.length,
           min_by(h.length, abs(h.length - c.length) * 100000 + h.length) AS reference_length
    FROM candidate c JOIN human h USING (image_id) GROUP BY ALL
), penalties AS (
    SELECT collection_id, translation, count(*) AS candidates,
           least(1.0, exp(1 - sum(reference_length) / sum(length))) AS brevity_penalty
    FROM closest GROUP BY ALL
), wide AS (
    SELECT collection_id, translation, max(precision) FILTER (n = 1) AS precision_1, max(precision) FILTER (n = 2) AS precision_2,
           max(precision) FILTER (n = 3) AS precision_3, max(precision) FILTER (n = 4) AS precision_4
    FROM precisions GROUP BY ALL
)
SELECT collection_id, translation, candidates, precision_1, precision_2, precision_3, precision_4, brevity_penalty,
       CASE WHEN precision_1 > 0 AND precision_2 > 0 AND precision_3 > 0 AND precision_4 > 0
            THEN brevity_penalty * (precision_1 * precision_2 * precision_3 * precision_4) ** 0.25 ELSE 0 END AS bleu
FROM penalties JOIN wide USING (collection_id, translation)
