-- Top 10 cleaned keywords per script over export lines read as plain text.
WITH clean AS (
    SELECT unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(value, '[^\p{L}\p{Nl}\p{No}_\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')), '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word
    FROM caption_export_lines
), tagged AS (
    SELECT CASE WHEN regexp_matches(word, '^[a-zA-Z]') THEN 'en' WHEN regexp_matches(word, '^[\x{0621}-\x{064A}]') THEN 'ar' END AS lang, word
    FROM clean
), freq AS (
    SELECT lang, word, count(*) AS frequency FROM tagged
    WHERE (lang = 'en' AND word NOT IN ({EN_SHORT})) OR (lang = 'ar' AND word NOT IN ({AR_PLUS}))
    GROUP BY lang, word
)
SELECT lang, word, frequency, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY frequency DESC, word) AS rank FROM freq
) WHERE rank <= 10
