-- uses: strict_documents
-- The top-level members of each document that is an object (element_no 0) and of each object in an array.
WITH readings AS MATERIALIZED (
    SELECT document, opener, if(opener = '{', '[' || document || ']', document) AS typed,
           regexp_replace(typed, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g') AS spelled
    FROM strict_documents
    WHERE opener IN ('{', '[')
), elements AS (
    SELECT document, json_array_length(typed) AS elements,
           unnest(range(1, json_array_length(typed)::INT + 1)) * (opener = '[')::INT AS element_no,
           unnest(json_extract(typed, '$[*]')) AS typed_element,
           unnest(json_extract(spelled, '$[*]')) AS spelled_element
    FROM readings
), members AS (
    SELECT document, elements, element_no,
           unnest(range(len(json_keys(typed_element)))) AS member_no,
           unnest(json_keys(typed_element)) AS name,
           unnest(json_type(typed_element, '$.*')) AS kind,
           unnest(json_extract_string(spelled_element, '$.*')) AS text
    FROM elements
    WHERE json_type(typed_element) = 'OBJECT'
)
SELECT * EXCLUDE (text),
       CASE WHEN kind = 'VARCHAR' THEN text END AS as_string,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND try_cast(text AS DECIMAL(38, 18)) % 1 = 0
            THEN try_cast(try_cast(text AS DECIMAL(38, 18)) AS BIGINT) END AS as_integer
FROM members
QUALIFY member_no = max(member_no) OVER (PARTITION BY md5(document), element_no, name)
