-- uses: archive_notifications, archived_interactions
-- Each viewer's first alert for a reel, and how their first visit to the reel relates to it.
SELECT viewer_id, reel_id, event_timestamp AS alert_ms,
       coalesce(visit_ms <= event_timestamp, false) AS already_seen,
       coalesce(visit_ms::HUGEINT - event_timestamp BETWEEN 1 AND 86400000, false) AS responded
FROM archive_notifications
LEFT JOIN (
    SELECT actor_id AS viewer_id, reel_id, min(event_timestamp) AS visit_ms FROM archived_interactions GROUP BY ALL
) USING (viewer_id, reel_id)
WHERE unique_friend_likes = 2
