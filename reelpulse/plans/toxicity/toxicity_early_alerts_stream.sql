-- uses: scored_messages
WITH running AS (
    SELECT post_id, bucket_start, message_id, publish_time AS alert_time,
           count(*) OVER so_far AS comments_so_far, count(*) FILTER (toxic) OVER so_far AS toxic_so_far
    FROM scored_messages
    WINDOW so_far AS (PARTITION BY post_id, bucket_start ORDER BY publish_time, message_id ROWS UNBOUNDED PRECEDING)
)
SELECT * FROM running
WHERE comments_so_far >= 3 AND toxic_so_far / comments_so_far > 0.3::DOUBLE
QUALIFY row_number() OVER (PARTITION BY post_id, bucket_start ORDER BY comments_so_far) = 1
