-- uses: archived_interactions, stored_edges
SELECT friend_id AS viewer_id, reel_id, actor_id, event_id, event_type, event_timestamp
FROM archived_interactions
JOIN stored_edges USING (actor_id)
WHERE quality
