-- uses: checked_messages
SELECT message_id, publish_time, event_id, event_timestamp, user_id, post_id, comment_text
FROM checked_messages
WHERE feed = 'comments' AND accepted
