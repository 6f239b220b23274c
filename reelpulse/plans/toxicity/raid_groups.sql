-- uses: raid_pairs
WITH RECURSIVE peeling AS (
    -- A step's links are final once that step has removed none.
    SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS other_id, false AS final FROM raid_pairs
    UNION ALL
    SELECT user_id, other_id, bool_and(stays) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 2 AND count(*) OVER (PARTITION BY other_id) >= 2 AS stays
        FROM peeling
        WHERE NOT final
    )
    QUALIFY stays
), core AS (
    SELECT user_id, other_id FROM peeling WHERE final
), reached AS (
    SELECT user_id, user_id AS origin FROM core
    UNION
    SELECT other_id, origin FROM reached JOIN core USING (user_id) WHERE origin < other_id
)
SELECT user_id, partners, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
JOIN (SELECT user_id, count(*) AS partners FROM core GROUP BY ALL) USING (user_id)
GROUP BY user_id, partners
