-- uses: archived_interactions, decode_interactions
SELECT event_id, event_timestamp, event_type, actor_id, reel_id, author_id, watch_time_ms, surface, publish_time,
       if(count(DISTINCT origin) OVER (PARTITION BY event_id) = 2, 'both', origin) AS found_in
FROM (
    SELECT *, 'archive' AS origin FROM archived_interactions
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin FROM decode_interactions
)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY (publish_time, event_timestamp, event_type, actor_id, reel_id, author_id, watch_time_ms, surface) DESC
) = 1
