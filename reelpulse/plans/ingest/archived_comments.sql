-- The archived comments without nulls.
SELECT * REPLACE (make_timestamp(epoch_us(publish_time)) AS publish_time)
FROM post_comments
WHERE COLUMNS(*) IS NOT NULL
