-- uses: heard_events
SELECT viewer_id, reel_id, bucket_start_ms, count(DISTINCT actor_id) AS friends, count(*) AS interactions
FROM (
    SELECT *, event_timestamp - (event_timestamp % 900000 + 900000) % 900000 - 900000 * unnest(range(4))
                  AS bucket_start_ms
    FROM heard_events
)
GROUP BY viewer_id, reel_id, bucket_start_ms
HAVING friends >= 2
