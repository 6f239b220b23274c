-- uses: quality_messages, stored_edges
SELECT friend_id AS viewer_id, reel_id, count(*) AS buzz_count,
       min(event_timestamp) AS first_event_ms, max(event_timestamp) AS last_event_ms, count(*) >= 2 AS buzzing
FROM quality_messages
JOIN stored_edges USING (actor_id)
GROUP BY friend_id, reel_id
