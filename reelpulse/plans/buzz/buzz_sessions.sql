-- uses: heard_events
WITH marked AS (
    SELECT *, event_timestamp::HUGEINT - lag(event_timestamp) OVER pair > 1800000 AS opens
    FROM heard_events
    WINDOW pair AS (PARTITION BY viewer_id, reel_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY viewer_id, reel_id ORDER BY event_timestamp) AS session_no
    FROM marked
)
SELECT viewer_id, reel_id, min(event_timestamp) AS session_start_ms, max(event_timestamp) AS session_end_ms,
       count(DISTINCT actor_id)::INT AS unique_friend_likes, count(*) AS interactions
FROM numbered
GROUP BY viewer_id, reel_id, session_no
HAVING unique_friend_likes >= 2
