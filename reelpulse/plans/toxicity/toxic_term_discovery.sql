-- uses: text_scores
WITH decided AS (
    SELECT is_toxic, lowered FROM comment_reviews JOIN text_scores USING (comment_text) WHERE is_toxic IS NOT NULL
)
SELECT word, count(*) FILTER (is_toxic) AS toxic_reviews, count(*) FILTER (NOT is_toxic) AS clean_reviews,
       ((toxic_reviews + 1) / (SELECT count(*) + 2 FROM decided WHERE is_toxic))
           / ((clean_reviews + 1) / (SELECT count(*) + 2 FROM decided WHERE NOT is_toxic)) AS lift,
       word IN (SELECT lower(trim(term, ' ')) FROM moderation_terms WHERE term IS NOT NULL) AS listed
FROM (SELECT is_toxic, unnest(list_distinct(regexp_extract_all(lowered, '[\pL\p{Nd}]+'))) AS word FROM decided)
GROUP BY word
HAVING count(*) >= 5
