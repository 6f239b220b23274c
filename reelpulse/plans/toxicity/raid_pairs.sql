-- uses: scored_comments, distinct_edges
WITH present AS (
    SELECT DISTINCT user_id, post_id, bucket_start FROM scored_comments WHERE toxic
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT post_id) AS shared_posts, count(*) AS shared_windows,
       [a.user_id, b.user_id] IN (SELECT list_sort([actor_id, friend_id]) FROM distinct_edges) AS connected
FROM present AS a
JOIN present AS b USING (post_id, bucket_start)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id
HAVING shared_posts >= 2
