-- uses: feed_windows, latest_revisions
SELECT post_id, bucket_start, total_comments, toxic_comments, toxicity_ratio, author_id, category, lang_code
FROM feed_windows
LEFT JOIN latest_revisions USING (post_id)
WHERE flagged
