-- Work sessions of each annotator, split at pauses of an hour; late revisions don't count.
WITH revisions AS (
    SELECT DISTINCT pair_id, revision, annotator_id, created_at FROM caption_pairs
    WHERE annotator_id IS NOT NULL AND ingested_at - created_at <= INTERVAL 24 HOURS
), marked AS (
    SELECT *, CASE WHEN created_at - lag(created_at) OVER by_time < INTERVAL 1 HOUR THEN 0 ELSE 1 END AS begins
    FROM revisions WINDOW by_time AS (PARTITION BY annotator_id ORDER BY created_at)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY annotator_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT annotator_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS revisions
FROM numbered GROUP BY annotator_id, session
