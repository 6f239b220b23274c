-- uses: scored_comments
WITH flagged AS (
    SELECT post_id, bucket_start,
           bucket_start - to_minutes(5 * row_number() OVER (PARTITION BY post_id ORDER BY bucket_start)) AS episode
    FROM scored_comments
    GROUP BY post_id, bucket_start
    HAVING count(*) FILTER (toxic) / count(*) > 0.3::DOUBLE
)
SELECT post_id, min(bucket_start) AS episode_start, max(bucket_start) + INTERVAL 5 MINUTE AS episode_end,
       count(DISTINCT bucket_start) AS flagged_windows, count(*) AS total_comments,
       count(*) FILTER (toxic) AS toxic_comments, count(DISTINCT user_id) FILTER (toxic) AS toxic_users
FROM scored_comments
JOIN flagged USING (post_id, bucket_start)
GROUP BY post_id, episode
