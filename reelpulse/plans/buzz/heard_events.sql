-- uses: archived_interactions, stored_edges
-- Each quality event once for each viewer who hears of it, however often their edge is repeated.
SELECT friend_id AS viewer_id, reel_id, actor_id, event_timestamp
FROM archived_interactions
JOIN (SELECT DISTINCT * FROM stored_edges) USING (actor_id)
WHERE quality
