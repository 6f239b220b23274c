-- uses: stored_edges
SELECT actor_id, list(friend_id ORDER BY friend_id) AS friends, count(*) AS friend_count
FROM stored_edges
GROUP BY actor_id
