-- The stored friend graph without repeats and self-edges.
SELECT DISTINCT actor_id, friend_id FROM friend_edges WHERE actor_id <> friend_id
