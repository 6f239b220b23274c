SELECT event_id, count(*) AS copies, count(DISTINCT publish_time) AS publishes,
       make_timestamp(epoch_us(min(publish_time))) AS first_published,
       make_timestamp(epoch_us(max(publish_time))) AS last_published,
       [name FOR name IN [
           if(count(DISTINCT [actor_id]) > 1, 'actor_id', NULL),
           if(count(DISTINCT [author_id]) > 1, 'author_id', NULL),
           if(count(DISTINCT [event_timestamp]) > 1, 'event_timestamp', NULL),
           if(count(DISTINCT [event_type]) > 1, 'event_type', NULL),
           if(count(DISTINCT [reel_id]) > 1, 'reel_id', NULL),
           if(count(DISTINCT [surface]) > 1, 'surface', NULL),
           if(count(DISTINCT [watch_time_ms]) > 1, 'watch_time_ms', NULL)
       ] IF name IS NOT NULL] AS differing_fields
FROM reel_interactions
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
