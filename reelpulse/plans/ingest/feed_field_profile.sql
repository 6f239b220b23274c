-- uses: feed_messages, object_members, required_fields
SELECT feed, name AS field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen,
       list_contains(required, name) AS in_schema
FROM feed_messages
JOIN required_fields USING (feed)
JOIN object_members ON document = payload AND element_no = 0
GROUP BY ALL
