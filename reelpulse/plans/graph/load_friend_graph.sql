SELECT file_name, line_no, split_part(line_text, ',', 1) AS actor_id, split_part(line_text, ',', 2) AS friend_id
FROM friend_graph_lines
WHERE line_text <> 'actor_id,friend_id' AND split_part(line_text, ',', 2) <> ''
