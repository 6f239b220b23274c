WITH exports AS (
    SELECT exported_at, row_number() OVER in_order AS export_no, lead(exported_at) OVER in_order AS replaced_at
    FROM (SELECT DISTINCT exported_at FROM friend_graph_exports)
    WINDOW in_order AS (ORDER BY exported_at)
), edges AS (
    SELECT exported_at, split_part(line_text, ',', 1) AS actor_id, split_part(line_text, ',', 2) AS friend_id,
           count(*) AS copies
    FROM friend_graph_exports
    WHERE line_text <> 'actor_id,friend_id' AND split_part(line_text, ',', 2) <> ''
    GROUP BY ALL
), runs AS (
    SELECT *, export_no - row_number() OVER (PARTITION BY actor_id, friend_id, copies ORDER BY export_no) AS run
    FROM edges JOIN exports USING (exported_at)
)
SELECT actor_id, friend_id, min(exported_at) AS valid_from, last(replaced_at ORDER BY export_no) AS valid_to, copies
FROM runs
GROUP BY actor_id, friend_id, copies, run
