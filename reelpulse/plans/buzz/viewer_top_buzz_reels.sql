-- uses: heard_events, archived_interactions
SELECT viewer_id,
       row_number() OVER (PARTITION BY viewer_id ORDER BY friends DESC, latest_ms DESC, reel_id)::INT AS reel_rank,
       reel_id, friends, latest_ms
FROM (
    SELECT viewer_id, reel_id, count(DISTINCT actor_id) AS friends, max(event_timestamp) AS latest_ms
    FROM heard_events
    GROUP BY ALL
)
ANTI JOIN (SELECT actor_id AS viewer_id, reel_id FROM archived_interactions) USING (viewer_id, reel_id)
WHERE friends >= 2
QUALIFY reel_rank <= 5
