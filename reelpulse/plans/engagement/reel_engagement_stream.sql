-- uses: archived_interactions
SELECT reel_id, time_bucket(INTERVAL 5 MINUTE, publish_time) AS bucket_start, count(*) AS interactions,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'like') AS like_count,
       count(*) FILTER (event_type = 'comment') AS comment_count,
       count(*) FILTER (quality) AS quality_count,
       count(DISTINCT actor_id) AS actors,
       avg(watch_time_ms) FILTER (event_type = 'view' AND watch_time_ms >= 0) AS mean_watch_ms
FROM archived_interactions
GROUP BY reel_id, bucket_start
