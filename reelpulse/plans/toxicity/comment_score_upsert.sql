-- uses: scored_messages
SELECT event_id, message_id, user_id, post_id, comment_text, toxicity_score, toxic
FROM scored_messages
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY publish_time DESC, message_id DESC) = 1
