-- uses: scored_comments
SELECT post_id,
       strftime(epoch_ms(min(event_timestamp)), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_start,
       strftime(epoch_ms(max(event_timestamp)), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end,
       count(*) AS total_comments, count(*) FILTER (toxic) AS toxic_comments,
       toxic_comments / total_comments AS toxicity_ratio, toxicity_ratio > 0.3::DOUBLE AS flagged
FROM scored_comments
GROUP BY post_id, bucket_start_ms
HAVING flagged
