-- uses: scored_messages
-- The verdict on each post and window of the comment feed.
SELECT post_id, bucket_start, min(event_timestamp) AS first_ms, max(event_timestamp) AS last_ms,
       count(*) AS total_comments, count(*) FILTER (toxic) AS toxic_comments,
       toxic_comments / total_comments AS toxicity_ratio, toxicity_ratio > 0.3::DOUBLE AS flagged
FROM scored_messages
GROUP BY post_id, bucket_start
