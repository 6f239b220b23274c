-- uses: stored_edges
WITH RECURSIVE links AS (
    SELECT actor_id AS user_id, friend_id AS other_id FROM stored_edges
    UNION SELECT friend_id, actor_id FROM stored_edges
), reached AS (
    -- A component's least user has no lesser neighbour, so only such users need to start a search.
    SELECT user_id, user_id AS origin FROM links GROUP BY user_id HAVING user_id <= min(other_id)
    UNION
    SELECT other_id, min(origin) FROM reached JOIN links USING (user_id) WHERE origin < other_id GROUP BY other_id
)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY user_id
