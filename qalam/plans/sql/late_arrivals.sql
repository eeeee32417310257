-- Per UTC day of writing: revisions, revisions over a day late, and the worst delay in seconds.
WITH r AS (SELECT DISTINCT pair_id, revision, created_at, ingested_at FROM caption_pairs)
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS revisions,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created_at) > 86400000000) AS late_revisions,
       floor(max(epoch_us(ingested_at) - epoch_us(created_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM r GROUP BY ALL
