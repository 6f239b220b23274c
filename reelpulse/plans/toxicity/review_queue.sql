-- uses: scored_comments
WITH latest AS (
    SELECT * FROM scored_comments
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY publish_time DESC, comment_text DESC, post_id DESC) = 1
)
SELECT publish_time::DATE AS queue_date,
       row_number() OVER (PARTITION BY queue_date ORDER BY toxicity_score DESC, publish_time, event_id)::INT
           AS queue_rank,
       event_id, post_id, toxicity_score
FROM latest
ANTI JOIN (SELECT event_id FROM comment_reviews WHERE is_toxic IS NOT NULL) USING (event_id)
WHERE toxic
QUALIFY queue_rank <= 50
