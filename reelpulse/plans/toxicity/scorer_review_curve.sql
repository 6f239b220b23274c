-- uses: text_scores
WITH verdicts AS (
    SELECT cut_pct, is_toxic, coalesce(toxicity_score > cut_pct / 100, false) AS predicted
    FROM (SELECT unnest(range(0, 101, 5))::INT AS cut_pct)
    LEFT JOIN (comment_reviews JOIN text_scores USING (comment_text)) ON true
)
SELECT cut_pct,
       count(*) FILTER (predicted AND is_toxic) AS true_positives,
       count(*) FILTER (predicted AND NOT is_toxic) AS false_positives,
       count(*) FILTER (NOT predicted AND is_toxic) AS false_negatives,
       count(*) FILTER (NOT predicted AND NOT is_toxic) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM verdicts
GROUP BY cut_pct
