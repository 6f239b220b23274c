-- uses: decode_interactions, scored_messages
SELECT actions.message_id AS interaction_message_id, texts.message_id AS comment_message_id, actor_id, reel_id, toxic
FROM (SELECT DISTINCT * FROM decode_interactions WHERE event_type = 'comment') AS actions
LEFT JOIN (SELECT DISTINCT * FROM scored_messages) AS texts
    ON user_id = actor_id AND post_id = reel_id
    AND abs(epoch_us(texts.publish_time) - epoch_us(actions.publish_time)) <= 120000000
