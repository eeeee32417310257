-- Which revision of each pair was shown from when to when.
WITH revs AS (SELECT DISTINCT pair_id, revision, ingested_at, caption_en, caption_ar FROM caption_pairs)
SELECT r.pair_id, r.revision, any_value(r.ingested_at) AS valid_from, min(h.ingested_at) AS valid_to,
       first(r.caption_en) AS caption_en, first(r.caption_ar) AS caption_ar
FROM revs r LEFT JOIN revs h ON h.pair_id = r.pair_id AND h.revision > r.revision
GROUP BY r.pair_id, r.revision
HAVING min(h.ingested_at) IS NULL OR any_value(r.ingested_at) < min(h.ingested_at)
