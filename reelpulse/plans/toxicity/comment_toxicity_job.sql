-- uses: feed_windows
SELECT post_id,
       strftime(epoch_ms(first_ms), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_start,
       strftime(epoch_ms(last_ms), '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end,
       total_comments, toxic_comments, toxicity_ratio, flagged
FROM feed_windows
WHERE flagged
