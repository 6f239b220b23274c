-- The payloads and uploads that are one strict JSON value. json_valid lets trailing commas and NaN pass.
SELECT document, left(ltrim(document, E' \t\r\n'), 1) AS opener
FROM (
    SELECT payload AS document FROM interaction_messages
    UNION SELECT payload FROM comment_messages
    UNION SELECT file_text FROM interaction_dumps
)
WHERE json_valid(document)
  AND NOT regexp_matches(regexp_replace(document, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
