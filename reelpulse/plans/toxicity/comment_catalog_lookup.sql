-- uses: archived_comments
SELECT event_id, comments.post_id, publish_time, revision_id, author_id, category, lang_code
FROM (SELECT *, row_number() OVER () AS row_no FROM archived_comments) AS comments
LEFT JOIN post_catalog ON post_catalog.post_id = comments.post_id AND epoch_us(updated_at) <= epoch_us(publish_time)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY updated_at DESC, revision_id DESC) = 1
