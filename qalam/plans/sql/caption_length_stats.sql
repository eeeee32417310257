-- Count, mean, sample deviation, min, max, median and 90th percentile of word counts per language.
WITH cur AS (
    SELECT * FROM caption_pairs
    QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY revision DESC) = 1
), cp AS (SELECT * FROM cur WHERE caption_en IS NOT NULL AND caption_ar IS NOT NULL), l AS (
    SELECT 'en' AS lang, len(regexp_extract_all(caption_en, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS length FROM cp UNION ALL SELECT 'ar' AS lang, len(regexp_extract_all(caption_ar, '[^\t-\r\x1c-\x1f\x85\p{Z}]+')) AS length FROM cp
), h AS (
    SELECT lang, length, count(*) AS c FROM l GROUP BY ALL
), cum AS (
    SELECT lang, length, sum(c) OVER (PARTITION BY lang ORDER BY length) AS upto, sum(c) OVER (PARTITION BY lang) AS n FROM h
), p AS (
    SELECT lang, min(length) FILTER (WHERE upto * 2 >= n) AS median, min(length) FILTER (WHERE upto * 10 >= n * 9) AS p90
    FROM cum GROUP BY ALL
)
SELECT s.lang, s.captions, s.mean, s.stddev, s.min, s.max, p.median::INTEGER AS median, p.p90::INTEGER AS p90 FROM (
    SELECT lang, count(*) AS captions, avg(length) AS mean, stddev_samp(length) AS stddev,
           min(length)::INTEGER AS min, max(length)::INTEGER AS max
    FROM l GROUP BY ALL
) s JOIN p USING (lang)
