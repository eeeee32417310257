-- Share of raw space tokens removed by the long stop lists, per collection and language.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), tok AS (
    SELECT collection_id, 'en' AS lang, unnest(string_split(caption_en, ' ')) AS word FROM cur WHERE caption_en IS NOT NULL
    UNION ALL
    SELECT collection_id, 'ar' AS lang, unnest(string_split(caption_ar, ' ')) AS word FROM cur WHERE caption_ar IS NOT NULL
), flagged AS (
    SELECT collection_id, lang,
           (lang = 'en' AND word IN ({EN_LONG})) OR (lang = 'ar' AND word IN ({AR_BASE})) AS stop
    FROM tok
)
SELECT collection_id, lang, count(*) AS tokens, count(*) FILTER (WHERE stop) AS stop_tokens,
       count(*) FILTER (WHERE stop) / count(*) AS share
FROM flagged GROUP BY ALL
