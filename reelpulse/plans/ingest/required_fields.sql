-- The fields that each feed's messages must have.
SELECT 'interactions' AS feed,
       ['actor_id', 'author_id', 'event_id', 'event_timestamp', 'event_type', 'reel_id', 'surface', 'watch_time_ms']
           AS required
UNION ALL
SELECT 'comments', ['comment_text', 'event_id', 'event_timestamp', 'post_id', 'user_id']
