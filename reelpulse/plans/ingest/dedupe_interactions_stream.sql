-- uses: decode_interactions
SELECT * EXCLUDE (message_id, publish_time), message_id, publish_time
FROM decode_interactions
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY publish_time, message_id) = 1
