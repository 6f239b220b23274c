-- uses: quality_messages, stored_edges
WITH marked AS (
    SELECT friend_id AS viewer_id, reel_id, publish_time,
           coalesce(publish_time > lag(publish_time) OVER pair + INTERVAL 6 HOUR, true) AS opens
    FROM quality_messages
    JOIN stored_edges USING (actor_id)
    WINDOW pair AS (PARTITION BY friend_id, reel_id ORDER BY publish_time)
), streaks AS (
    SELECT *, max(publish_time) FILTER (opens) OVER pair AS streak_start
    FROM marked
    WINDOW pair AS (PARTITION BY viewer_id, reel_id ORDER BY publish_time)
)
SELECT viewer_id, reel_id, streak_start,
       row_number() OVER (PARTITION BY viewer_id, reel_id, streak_start ORDER BY publish_time)::INT
           AS unique_friend_likes,
       publish_time AS alert_time
FROM streaks
QUALIFY unique_friend_likes >= 2
