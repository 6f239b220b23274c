-- uses: object_members
-- Each object's usable value for every field of either feed, and the names of the fields that have one.
SELECT document, element_no,
       max(as_string) FILTER (name = 'event_id') AS event_id,
       max(as_integer) FILTER (name = 'event_timestamp') AS event_timestamp,
       max(as_string) FILTER (name = 'event_type') AS event_type,
       max(as_string) FILTER (name = 'actor_id') AS actor_id,
       max(as_string) FILTER (name = 'reel_id') AS reel_id,
       max(as_string) FILTER (name = 'author_id') AS author_id,
       max(as_integer) FILTER (name = 'watch_time_ms') AS watch_time_ms,
       max(as_string) FILTER (name = 'surface') AS surface,
       max(as_string) FILTER (name = 'user_id') AS user_id,
       max(as_string) FILTER (name = 'post_id') AS post_id,
       max(as_string) FILTER (name = 'comment_text') AS comment_text,
       coalesce(list(name) FILTER (
           if(name IN ('event_timestamp', 'watch_time_ms'), as_integer IS NOT NULL, as_string IS NOT NULL)
       ), []) AS usable
FROM object_members
GROUP BY document, element_no
