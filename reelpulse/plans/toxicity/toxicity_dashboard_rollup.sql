-- uses: scored_comments, latest_revisions
SELECT (3 - bit_count(grouping(publish_date, category, lang_code)))::INT AS grain, publish_date, category, lang_code,
       count(*) AS total_comments, count(*) FILTER (toxic) AS toxic_comments,
       toxic_comments / total_comments AS toxicity_ratio,
       count(DISTINCT user_id) FILTER (toxic) AS toxic_users, avg(toxicity_score) AS mean_score
FROM (
    SELECT publish_time::DATE AS publish_date, coalesce(category, 'unknown') AS category,
           coalesce(lang_code, 'unknown') AS lang_code, user_id, toxic, toxicity_score
    FROM scored_comments
    LEFT JOIN latest_revisions USING (post_id)
)
GROUP BY ROLLUP (publish_date, category, lang_code)
HAVING count(*) > 0
