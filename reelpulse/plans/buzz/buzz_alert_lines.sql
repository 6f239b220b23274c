-- uses: live_notifications
SELECT viewer_id, reel_id, unique_friend_likes,
       'BUZZ ALERT: User ' || viewer_id || ' has ' || unique_friend_likes
           || ' friends who interacted with reel ' || reel_id AS alert_line
FROM live_notifications
