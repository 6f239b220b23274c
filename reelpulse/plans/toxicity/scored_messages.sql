-- uses: decode_comments, text_scores
-- The accepted comment messages with their scores and their windows of publish time.
SELECT *, time_bucket(INTERVAL 5 MINUTE, publish_time) AS bucket_start
FROM decode_comments
JOIN text_scores USING (comment_text)
