-- uses: checked_messages, object_members, required_fields
WITH rejected AS (
    SELECT DISTINCT message_id, payload FROM checked_messages WHERE feed = 'comments' AND NOT accepted
), chosen AS (
    SELECT message_id, wanted, as_string, as_integer
    FROM rejected
    JOIN object_members ON document = payload AND elements = 1
    JOIN (SELECT unnest(required) AS wanted FROM required_fields WHERE feed = 'comments')
      ON replace(wanted, '_', '') = replace(lower(name), '_', '') AND regexp_full_match(name, '[A-Za-z_]*')
    QUALIFY row_number() OVER (PARTITION BY message_id, wanted ORDER BY name = wanted DESC, member_no DESC) = 1
), repaired AS (
    SELECT message_id,
           max(as_string) FILTER (wanted = 'event_id') AS event_id,
           max(as_integer) FILTER (wanted = 'event_timestamp') AS event_timestamp,
           max(as_string) FILTER (wanted = 'user_id') AS user_id,
           max(as_string) FILTER (wanted = 'post_id') AS post_id,
           max(as_string) FILTER (wanted = 'comment_text') AS comment_text
    FROM chosen
    GROUP BY message_id
)
SELECT message_id, event_id IS NOT NULL AS recovered, event_id, event_timestamp, user_id, post_id, comment_text
FROM rejected
LEFT JOIN (SELECT * FROM repaired WHERE COLUMNS(*) IS NOT NULL) USING (message_id)
