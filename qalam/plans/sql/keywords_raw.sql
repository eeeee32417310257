-- Top 10 raw space tokens per language after the case-sensitive long stop lists.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), tok AS (
    SELECT 'en' AS lang, unnest(string_split(caption_en, ' ')) AS word FROM cur WHERE caption_en IS NOT NULL
    UNION ALL
    SELECT 'ar' AS lang, unnest(string_split(caption_ar, ' ')) AS word FROM cur WHERE caption_ar IS NOT NULL
), freq AS (
    SELECT lang, word, count(*) AS frequency FROM tok
    WHERE NOT ((lang = 'en' AND word IN ({EN_LONG})) OR (lang = 'ar' AND word IN ({AR_BASE})))
    GROUP BY lang, word
)
SELECT lang, word, frequency, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY frequency DESC, word) AS rank FROM freq
) WHERE rank <= 10
