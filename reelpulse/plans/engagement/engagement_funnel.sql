-- uses: archived_interactions
WITH starts AS (
    SELECT actor_id, reel_id, surface, event_timestamp AS viewed_ms
    FROM archived_interactions
    WHERE event_type = 'view'
    QUALIFY row_number() OVER (PARTITION BY actor_id, reel_id ORDER BY event_timestamp, surface) = 1
), journeys AS (
    SELECT starts.surface,
           min(event_timestamp) FILTER (event_type = 'like' AND event_timestamp >= viewed_ms) AS liked_ms,
           max(event_timestamp) FILTER (event_type = 'comment') AS last_comment_ms
    FROM starts JOIN archived_interactions USING (actor_id, reel_id)
    GROUP BY actor_id, reel_id, starts.surface
)
SELECT surface, count(*) AS viewed, count(liked_ms) AS liked,
       count(*) FILTER (last_comment_ms >= liked_ms) AS commented,
       liked / viewed AS like_rate, commented / nullif(liked, 0) AS comment_rate
FROM journeys
GROUP BY surface
