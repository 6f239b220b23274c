-- uses: typed_objects, required_fields
SELECT file_name, element_no::INT AS element_no, event_id, event_timestamp, event_type, actor_id, reel_id,
       author_id, watch_time_ms, surface
FROM interaction_dumps
JOIN typed_objects ON document = file_text AND element_no > 0
WHERE list_has_all(usable, (SELECT required FROM required_fields WHERE feed = 'interactions'))
