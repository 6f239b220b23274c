-- uses: quality_messages, archived_interactions, stored_edges, friend_activity_feed
WITH live AS (
    SELECT friend_id AS viewer_id, reel_id
    FROM quality_messages
    JOIN stored_edges USING (actor_id)
    WHERE event_id NOT IN (SELECT event_id FROM archived_interactions)
)
SELECT viewer_id, reel_id,
       (coalesce(n, 0) + row_number() OVER (PARTITION BY viewer_id, reel_id))::INT AS unique_friend_likes,
       coalesce(n, 0) AS archive_count
FROM live
LEFT JOIN (SELECT viewer_id, reel_id, count(*) AS n FROM friend_activity_feed GROUP BY ALL) USING (viewer_id, reel_id)
QUALIFY unique_friend_likes >= 2
