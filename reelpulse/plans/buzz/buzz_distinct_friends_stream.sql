-- uses: quality_messages, stored_edges
WITH firsts AS (
    SELECT friend_id AS viewer_id, reel_id, actor_id, publish_time, message_id
    FROM quality_messages
    JOIN stored_edges USING (actor_id)
    QUALIFY row_number() OVER (PARTITION BY friend_id, reel_id, actor_id ORDER BY publish_time, message_id) = 1
)
SELECT viewer_id, reel_id,
       row_number() OVER (PARTITION BY viewer_id, reel_id ORDER BY publish_time, message_id)::INT
           AS unique_friend_likes,
       actor_id, message_id
FROM firsts
QUALIFY unique_friend_likes >= 2
