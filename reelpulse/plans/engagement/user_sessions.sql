-- uses: archived_interactions
WITH marked AS (
    SELECT *, event_timestamp::HUGEINT - lag(event_timestamp) OVER actor > 1800000 AS opens
    FROM archived_interactions
    WINDOW actor AS (PARTITION BY actor_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor_id ORDER BY event_timestamp) AS session_no FROM marked
)
SELECT actor_id, min(event_timestamp) AS session_start_ms, max(event_timestamp) AS session_end_ms,
       count(*) AS interactions, count(DISTINCT reel_id) AS reels, count(*) FILTER (quality) AS quality_interactions,
       first(surface ORDER BY event_timestamp, surface) AS entry_surface
FROM numbered
GROUP BY actor_id, session_no
