-- uses: live_notifications, feed_windows
SELECT viewer_id, reel_id, unique_friend_likes, alert_time, count(dated) > 0 AS held, max(dated) AS flag_time
FROM live_notifications
LEFT JOIN (SELECT post_id, bucket_start + INTERVAL 5 MINUTE AS dated FROM feed_windows WHERE flagged)
    ON post_id = reel_id AND dated <= alert_time AND dated > alert_time - INTERVAL 30 MINUTE
GROUP BY viewer_id, reel_id, unique_friend_likes, alert_time
