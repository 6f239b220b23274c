-- uses: scored_comments
SELECT post_id, bucket_start_ms, count(*) AS total_comments, count(*) FILTER (toxic) AS toxic_comments,
       toxic_comments / total_comments AS toxicity_ratio, toxicity_ratio > 0.3::DOUBLE AS flagged
FROM scored_comments
WHERE overdue_ms < 0
GROUP BY post_id, bucket_start_ms
