-- uses: archive_notifications
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (viewer ORDER BY event_timestamp, reel_id, unique_friend_likes) AS place,
           count(*) OVER viewer AS places
    FROM archive_notifications
    WINDOW viewer AS (PARTITION BY viewer_id)
), sent AS (
    SELECT viewer_id, place, event_timestamp AS sent_ms FROM candidates WHERE place = 1
    UNION ALL
    SELECT viewer_id, min(candidates.place), min(event_timestamp)
    FROM sent JOIN candidates USING (viewer_id)
    WHERE event_timestamp::HUGEINT - sent_ms >= 3600000
    GROUP BY viewer_id
)
SELECT viewer_id, sent_ms, reel_id, unique_friend_likes,
       coalesce(lead(place) OVER (PARTITION BY viewer_id ORDER BY place), places + 1) - place - 1 AS held_back
FROM sent
JOIN candidates USING (viewer_id, place)
