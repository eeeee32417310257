-- Perplexity of every caption under word and word-pair counts of all other captions of its language.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), texts AS (
    SELECT pair_id, 'en' AS lang, caption_en AS t FROM cur UNION ALL SELECT pair_id, 'ar', caption_ar FROM cur
), seq AS (
    SELECT lang, pair_id, regexp_extract_all(lower(regexp_replace(t, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g')),
                                             '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS w
    FROM texts WHERE t IS NOT NULL
), step AS (
    SELECT lang, pair_id, unnest(list_concat(['<start>'], w)) AS v, unnest(list_concat(w, ['<end>'])) AS w
    FROM seq WHERE len(w) > 0
), own AS (
    SELECT *, count(*) OVER (PARTITION BY lang, v, w) - count(*) OVER (PARTITION BY lang, pair_id, v, w) AS c_vw,
           count(*) OVER (PARTITION BY lang, v) - count(*) OVER (PARTITION BY lang, pair_id, v) AS c_v,
           count(*) OVER (PARTITION BY lang, w) - count(*) OVER (PARTITION BY lang, pair_id, w) AS u_w,
           count(*) OVER (PARTITION BY lang) - count(*) OVER (PARTITION BY lang, pair_id) AS u
    FROM step
), vocabulary AS (SELECT lang, count(DISTINCT w) AS size FROM step GROUP BY lang),
p AS (SELECT *, (u_w + 1) / (u + size) AS p_w FROM own JOIN vocabulary USING (lang))
SELECT lang, pair_id, (count(*) - 1)::INT AS words,
       exp(-avg(ln(CASE WHEN c_v = 0 THEN p_w ELSE (c_vw / c_v + p_w) / 2 END))) AS perplexity
FROM p GROUP BY lang, pair_id
