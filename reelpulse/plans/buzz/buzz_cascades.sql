-- uses: archived_interactions, distinct_edges
WITH RECURSIVE firsts AS (
    SELECT reel_id, actor_id AS user_id, min(event_timestamp) AS first_ms
    FROM archived_interactions
    WHERE quality
    GROUP BY ALL
), exposures AS MATERIALIZED (
    SELECT reel_id, friend_id AS user_id, actor_id AS parent_id, first_ms AS parent_ms
    FROM firsts JOIN distinct_edges ON actor_id = user_id
), children AS MATERIALIZED (
    SELECT reel_id, user_id, first_ms, parent_id
    FROM firsts JOIN exposures USING (reel_id, user_id)
    WHERE first_ms::HUGEINT - parent_ms BETWEEN 1 AND 86400000
    QUALIFY row_number() OVER (PARTITION BY reel_id, user_id ORDER BY parent_ms DESC, parent_id) = 1
), chains AS (
    SELECT reel_id, user_id, first_ms, NULL::VARCHAR AS parent_id, user_id AS root_id, 0 AS depth
    FROM firsts ANTI JOIN children USING (reel_id, user_id)
    UNION ALL
    SELECT children.*, root_id, depth + 1
    FROM chains JOIN children ON children.reel_id = chains.reel_id AND children.parent_id = chains.user_id
)
SELECT * FROM chains
