-- uses: scored_comments
WITH marked AS (
    SELECT post_id, publish_time, toxic, publish_time > lag(publish_time) OVER post + INTERVAL 5 MINUTE AS opens
    FROM scored_comments
    WINDOW post AS (PARTITION BY post_id ORDER BY publish_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY post_id ORDER BY publish_time) AS session_no FROM marked
)
SELECT post_id, min(publish_time) AS session_start, max(publish_time) AS session_end,
       count(*) AS total_comments, count(*) FILTER (toxic) AS toxic_comments,
       toxic_comments / total_comments AS toxicity_ratio, toxicity_ratio > 0.3::DOUBLE AS flagged
FROM numbered
GROUP BY post_id, session_no
