-- The raw messages of both feeds.
SELECT 'interactions' AS feed, message_id, make_timestamp(epoch_us(publish_time)) AS publish_time, payload
FROM interaction_messages
UNION ALL
SELECT 'comments', message_id, make_timestamp(epoch_us(publish_time)), payload
FROM comment_messages
