-- uses: scored_comments
WITH score_cuts AS (
    SELECT unnest([40, 50, 60]) AS score_cut_pct
), windows AS (
    SELECT score_cut_pct AS cut, post_id, count(*) AS total,
           count(*) FILTER (toxicity_score > score_cut_pct / 100) AS above
    FROM scored_comments, score_cuts
    GROUP BY score_cut_pct, post_id, bucket_start
), settings AS (
    SELECT *, unnest([1, 3, 10]) AS min_comments FROM (SELECT *, unnest([10, 30, 50]) AS ratio_cut_pct FROM score_cuts)
)
SELECT score_cut_pct, ratio_cut_pct, min_comments, count(post_id) AS flagged_windows,
       count(DISTINCT post_id) AS flagged_posts, coalesce(sum(above), 0)::BIGINT AS toxic_comments
FROM settings
LEFT JOIN windows ON cut = score_cut_pct AND total >= min_comments AND above / total > ratio_cut_pct / 100
GROUP BY score_cut_pct, ratio_cut_pct, min_comments
