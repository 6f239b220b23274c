-- uses: checked_messages
SELECT message_id, publish_time, event_id, event_timestamp, event_type, actor_id, reel_id, author_id,
       watch_time_ms, surface
FROM checked_messages
WHERE feed = 'interactions' AND accepted
