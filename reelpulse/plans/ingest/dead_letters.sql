-- uses: checked_messages
SELECT feed, message_id, payload, bad_fields,
       CASE WHEN bad_fields IS NOT NULL THEN 'missing, null or mistyped: ' || array_to_string(bad_fields, ', ')
            WHEN payload IS NULL THEN 'payload is missing'
            WHEN trim(payload, E' \t\r\n') = '' THEN 'payload is empty'
            ELSE 'payload is not exactly one strict JSON object' END AS reason
FROM checked_messages
WHERE NOT accepted
