-- uses: distinct_edges
WITH RECURSIVE users AS (
    SELECT user_id, (SELECT count(*) FROM distinct_edges WHERE friend_id = user_id) AS heard, count(*) OVER () AS n
    FROM (SELECT actor_id AS user_id FROM distinct_edges UNION SELECT friend_id FROM distinct_edges)
), shares AS (
    -- Everyone also gives nothing to themselves, which keeps users who receive nothing in the result.
    SELECT friend_id AS giver, actor_id AS taker, 1 / heard AS share, 0 AS to_all, n
    FROM distinct_edges JOIN users ON user_id = friend_id
    UNION ALL
    SELECT user_id, user_id, 0, (heard = 0)::INT, n FROM users
), ranks AS (
    SELECT 0 AS step, user_id, 1 / n AS influence FROM users
    UNION ALL
    SELECT step + 1, taker, 0.15 / n + 0.85 * (sum(influence * share) + sum(sum(influence * to_all)) OVER () / n)
    FROM ranks JOIN shares ON giver = user_id
    WHERE step < 20
    GROUP BY step, taker, n
)
SELECT user_id, influence FROM ranks WHERE step = 20
