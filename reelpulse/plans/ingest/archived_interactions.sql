-- The archived interactions without nulls, and whether each counts towards buzz.
SELECT * REPLACE (make_timestamp(epoch_us(publish_time)) AS publish_time),
       event_type = 'comment' OR (event_type = 'like' AND watch_time_ms > 2000) AS quality
FROM reel_interactions
WHERE COLUMNS(*) IS NOT NULL
