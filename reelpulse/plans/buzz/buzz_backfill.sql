-- uses: archive_notifications
SELECT viewer_id, reel_id, unique_friend_likes,
       strftime(epoch_ms(event_timestamp), '%Y-%m-%dT%H:%M:%S.%gZ') AS buzz_session_ended_at
FROM archive_notifications
