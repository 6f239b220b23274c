-- uses: distinct_edges
WITH candidates AS (
    SELECT near.friend_id AS viewer_id, far.actor_id AS suggested_id, count(*) AS shared_friends
    FROM distinct_edges AS near
    JOIN distinct_edges AS far ON far.friend_id = near.actor_id
    GROUP BY ALL
)
SELECT viewer_id,
       row_number() OVER (PARTITION BY viewer_id ORDER BY shared_friends DESC, suggested_id)::INT AS suggestion_rank,
       suggested_id, shared_friends
FROM candidates
ANTI JOIN distinct_edges ON friend_id = viewer_id AND actor_id = suggested_id
WHERE shared_friends >= 2 AND viewer_id <> suggested_id
QUALIFY suggestion_rank <= 5
