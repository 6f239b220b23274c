-- uses: heard_events
SELECT viewer_id, reel_id,
       row_number() OVER (PARTITION BY viewer_id, reel_id ORDER BY min(event_timestamp), actor_id)::INT
           AS unique_friend_likes,
       actor_id, min(event_timestamp) AS event_ms
FROM heard_events
GROUP BY viewer_id, reel_id, actor_id
QUALIFY unique_friend_likes >= 2
