-- uses: archived_interactions
WITH hours AS (
    SELECT reel_id, date_trunc('hour', publish_time) AS hour_start, count(*) AS hour_count
    FROM archived_interactions
    WHERE quality
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(hour_count), 0)::BIGINT
        FROM hours AS earlier
        WHERE earlier.reel_id = hours.reel_id
          AND earlier.hour_start >= hours.hour_start - INTERVAL 24 HOUR AND earlier.hour_start < hours.hour_start
    ) AS prior_count
    FROM hours
)
SELECT *, 24 * hour_count / nullif(prior_count, 0) AS lift
FROM compared
WHERE hour_count >= 5 AND 6 * hour_count > prior_count
