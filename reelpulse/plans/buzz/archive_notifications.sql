-- uses: friend_activity_feed
-- The notifications that the archive raises, each with the time of its event.
SELECT viewer_id, reel_id, event_timestamp,
       row_number() OVER (PARTITION BY viewer_id, reel_id ORDER BY event_timestamp)::INT AS unique_friend_likes
FROM friend_activity_feed
QUALIFY unique_friend_likes >= 2
