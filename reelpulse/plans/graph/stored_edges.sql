-- The stored friend graph's edges that have both ends.
SELECT actor_id, friend_id FROM friend_edges WHERE actor_id IS NOT NULL AND friend_id IS NOT NULL
