-- uses: decode_interactions
-- The accepted interaction messages that count towards buzz.
SELECT * FROM decode_interactions WHERE event_type = 'comment' OR (event_type = 'like' AND watch_time_ms > 2000)
