WITH table_rows AS (
    SELECT 'reel_interactions' AS table_name, to_json(t) AS content FROM reel_interactions t
    UNION ALL SELECT 'post_comments', to_json(t) FROM post_comments t
    UNION ALL SELECT 'friend_edges', to_json(t) FROM friend_edges t
), table_columns AS (
    SELECT 'reel_interactions' AS table_name, column_name FROM (DESCRIBE reel_interactions)
    UNION ALL SELECT 'post_comments', column_name FROM (DESCRIBE post_comments)
    UNION ALL SELECT 'friend_edges', column_name FROM (DESCRIBE friend_edges)
), cells AS (
    SELECT table_name,
           len([kind FOR kind IN json_type(content, '$.*') IF kind = 'NULL']) AS nulls_in_row,
           unnest(json_keys(content)) AS column_name,
           unnest(json_extract_string(content, '$.*')) AS cell
    FROM table_rows
)
SELECT table_name, column_name,
       count(nulls_in_row) AS total_rows,
       count(nulls_in_row) - count(cell) AS null_rows,
       count(*) FILTER (cell IS NULL AND nulls_in_row = 1) AS sole_null_rows,
       count(*) FILTER (cell = '') AS empty_rows,
       count(*) FILTER (starts_with(cell, ' ') OR ends_with(cell, ' ')) AS padded_rows,
       count(DISTINCT cell) AS distinct_values
FROM table_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
