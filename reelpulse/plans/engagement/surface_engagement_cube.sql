-- uses: archived_interactions
SELECT publish_date, surface, event_type, count(*) AS interactions, count(*) FILTER (quality) AS quality_interactions,
       quality_interactions / interactions AS quality_rate, count(DISTINCT actor_id) AS actors,
       avg(watch_time_ms) FILTER (watch_time_ms >= 0) AS mean_watch_ms
FROM (SELECT *, publish_time::DATE AS publish_date FROM archived_interactions)
GROUP BY CUBE (publish_date, surface, event_type)
HAVING count(*) > 0
