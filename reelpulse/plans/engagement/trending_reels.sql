-- uses: archived_interactions
WITH charts AS (
    SELECT chart_time,
           row_number() OVER (PARTITION BY chart_time ORDER BY count(DISTINCT actor_id) DESC, reel_id)::INT
               AS reel_rank,
           reel_id, count(DISTINCT actor_id) AS actors
    FROM (
        SELECT *, date_trunc('hour', publish_time) + to_hours(unnest(range(1, 7))) AS chart_time
        FROM archived_interactions
        WHERE quality
    )
    GROUP BY chart_time, reel_id
    QUALIFY reel_rank <= 10
)
SELECT charts.*, earlier.reel_rank AS previous_rank
FROM charts
LEFT JOIN charts AS earlier
    ON earlier.reel_id = charts.reel_id AND earlier.chart_time = charts.chart_time - INTERVAL 1 HOUR
