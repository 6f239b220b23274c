-- uses: stored_edges, distinct_edges, friend_activity_feed
SELECT user_id,
       (SELECT count(*) FROM distinct_edges WHERE actor_id = user_id) AS out_degree,
       (SELECT count(*) FROM distinct_edges WHERE friend_id = user_id) AS in_degree,
       (SELECT count(*)
        FROM (SELECT actor_id, friend_id FROM distinct_edges INTERSECT SELECT friend_id, actor_id FROM distinct_edges)
        WHERE actor_id = user_id) AS mutual_friends,
       (SELECT count(*) FROM friend_activity_feed WHERE actor_id = user_id) AS rows_sent,
       (SELECT count(*) FROM friend_activity_feed WHERE viewer_id = user_id) AS rows_received
FROM (SELECT actor_id AS user_id FROM stored_edges UNION SELECT friend_id FROM stored_edges)
