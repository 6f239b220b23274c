-- Each post's latest catalog entry.
SELECT post_id, author_id, category, lang_code
FROM post_catalog
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY updated_at DESC, revision_id DESC) = 1
