-- uses: scored_comments
SELECT post_id, bucket_start, bucket_start + INTERVAL 5 MINUTE AS bucket_end,
       count(*) AS total_comments, count(*) FILTER (toxic) AS toxic_comments,
       toxic_comments / total_comments AS toxicity_ratio
FROM (
    SELECT post_id, toxic, date_trunc('minute', publish_time) - to_minutes(unnest(range(5))) AS bucket_start
    FROM scored_comments
)
GROUP BY post_id, bucket_start
HAVING toxicity_ratio > 0.3::DOUBLE
