-- What each revision after the first did to each caption compared with the revision before it.
WITH r AS (SELECT DISTINCT pair_id, revision, caption_en, caption_ar FROM caption_pairs),
l AS (
    SELECT pair_id, revision, 'en' AS lang, caption_en AS text FROM r
    UNION ALL SELECT pair_id, revision, 'ar' AS lang, caption_ar AS text FROM r
), p AS (
    SELECT *, lag(text) OVER (PARTITION BY pair_id, lang ORDER BY revision) AS prev,
           row_number() OVER (PARTITION BY pair_id, lang ORDER BY revision) AS n
    FROM l
), w AS (
    SELECT *, coalesce(regexp_matches(text, '[^\t-\r\x1c-\x1f\x85\p{Z}]'), false) AS now_words,
              coalesce(regexp_matches(prev, '[^\t-\r\x1c-\x1f\x85\p{Z}]'), false) AS prev_words
    FROM p WHERE n > 1
)
SELECT pair_id, revision, lang,
       CASE WHEN text IS NOT DISTINCT FROM prev THEN 'unchanged'
            WHEN prev_words AND NOT now_words THEN 'blanked'
            WHEN NOT prev_words AND now_words THEN 'filled'
            WHEN NOT prev_words AND NOT now_words THEN 'unchanged'
            WHEN lower(regexp_replace(regexp_replace(text, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g'), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))
               = lower(regexp_replace(regexp_replace(prev, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g'), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))
                THEN 'spacing_or_case'
            ELSE 'rewritten' END AS change
FROM w
