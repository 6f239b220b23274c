-- uses: scored_comments, toxicity_late_drop_stream
WITH recounted AS (
    SELECT post_id, bucket_start_ms, count(*) AS total_comments, count(*) FILTER (toxic) AS toxic_comments,
           count(*) FILTER (overdue_ms >= 0) AS late_comments, toxic_comments / total_comments > 0.3::DOUBLE AS is_due
    FROM scored_comments
    GROUP BY post_id, bucket_start_ms
)
SELECT post_id, bucket_start_ms,
       CASE WHEN is_due AND is_stored THEN 'update' WHEN is_due THEN 'insert' ELSE 'delete' END AS correction,
       total_comments, toxic_comments, late_comments
FROM recounted
LEFT JOIN (SELECT post_id, bucket_start_ms, flagged AS is_stored FROM toxicity_late_drop_stream)
    USING (post_id, bucket_start_ms)
WHERE late_comments > 0 AND (is_due OR is_stored)
