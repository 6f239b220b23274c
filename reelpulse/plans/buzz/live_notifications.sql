-- uses: quality_messages, load_friend_graph
-- The notifications that the feed raises over the exported graph, each with its message's publish time.
SELECT friend_id AS viewer_id, reel_id,
       row_number() OVER (PARTITION BY friend_id, reel_id ORDER BY publish_time)::INT AS unique_friend_likes,
       publish_time AS alert_time
FROM quality_messages
JOIN load_friend_graph USING (actor_id)
QUALIFY unique_friend_likes >= 2
