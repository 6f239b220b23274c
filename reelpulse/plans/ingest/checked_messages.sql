-- uses: feed_messages, required_fields, strict_documents, typed_objects
-- Every message with its usable fields and whether it is accepted.
SELECT feed_messages.*, typed_objects.* EXCLUDE (document, element_no, usable),
       CASE WHEN payload IN (SELECT document FROM strict_documents WHERE opener = '{')
            THEN [name FOR name IN required IF NOT list_contains(coalesce(usable, []), name)] END AS bad_fields,
       coalesce(list_has_all(usable, required), false) AS accepted
FROM feed_messages
JOIN required_fields USING (feed)
LEFT JOIN typed_objects ON document = payload AND element_no = 0
