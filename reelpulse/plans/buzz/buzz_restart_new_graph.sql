-- uses: quality_messages, stored_edges, load_friend_graph
SELECT friend_id AS viewer_id, reel_id,
       row_number() OVER (PARTITION BY friend_id, reel_id ORDER BY run_no)::INT AS unique_friend_likes, run_no
FROM (SELECT *, if(publish_time < TIMESTAMP '2025-03-18 12:00:00', 1, 2) AS run_no FROM quality_messages)
JOIN (
    SELECT actor_id, friend_id, 1 AS run_no FROM stored_edges
    UNION ALL SELECT actor_id, friend_id, 2 FROM load_friend_graph
) USING (actor_id, run_no)
QUALIFY unique_friend_likes >= 2
