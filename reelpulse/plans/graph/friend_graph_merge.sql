-- uses: stored_edges, load_friend_graph
SELECT actor_id, friend_id, coalesce(stored.copies, 0) AS old_copies, coalesce(exported.copies, 0) AS new_copies,
       CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'kept' END AS edge_change
FROM (SELECT actor_id, friend_id, count(*) AS copies FROM stored_edges GROUP BY ALL) AS stored
FULL JOIN (SELECT actor_id, friend_id, count(*) AS copies FROM load_friend_graph GROUP BY ALL) AS exported
    USING (actor_id, friend_id)
