-- uses: archived_comments, text_scores
-- The archived comments with their scores and their windows by either clock.
SELECT *, time_bucket(INTERVAL 5 MINUTE, publish_time) AS bucket_start,
       event_timestamp - (event_timestamp % 300000 + 300000) % 300000 AS bucket_start_ms,
       epoch_us(publish_time)::HUGEINT // 1000 - bucket_start_ms - 300000 AS overdue_ms
FROM archived_comments
JOIN text_scores USING (comment_text)
