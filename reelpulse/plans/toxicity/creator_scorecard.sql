-- uses: archived_interactions, scored_comments, latest_revisions
WITH engagement AS (
    SELECT latest_revisions.author_id, count(*) AS acts, count(*) FILTER (quality) AS quality_acts,
           count(DISTINCT actor_id) AS actors
    FROM archived_interactions JOIN latest_revisions ON post_id = reel_id
    GROUP BY ALL
), reception AS (
    SELECT author_id, count(*) AS written, count(*) FILTER (toxic) AS rude
    FROM scored_comments JOIN latest_revisions USING (post_id)
    GROUP BY ALL
)
SELECT author_id, reels, coalesce(acts, 0) AS interactions, coalesce(quality_acts, 0) AS quality_interactions,
       coalesce(actors, 0) AS audience, coalesce(written, 0) AS total_comments, coalesce(rude, 0) AS toxic_comments,
       rude / written AS toxicity_ratio
FROM (SELECT author_id, count(*) AS reels FROM latest_revisions WHERE author_id IS NOT NULL GROUP BY ALL)
LEFT JOIN engagement USING (author_id)
LEFT JOIN reception USING (author_id)
