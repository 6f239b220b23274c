-- uses: stored_edges
SELECT actor_id, page_no, list(friend_id ORDER BY friend_id) AS friends
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY actor_id ORDER BY friend_id) + 99) // 100)::INT AS page_no
    FROM (SELECT DISTINCT * FROM stored_edges)
)
GROUP BY actor_id, page_no
