-- uses: keyword_list, decode_comments
-- The keyword score of every distinct text in the archive, the feed and the reviews.
WITH texts AS (
    SELECT comment_text FROM post_comments
    UNION SELECT comment_text FROM decode_comments
    UNION SELECT comment_text FROM comment_reviews
), prepared AS (
    -- DuckDB lowers letter by letter; Unicode's full mapping differs for the dotted I and the final sigma.
    SELECT comment_text, (SELECT keywords FROM keyword_list) AS keywords,
           lower(regexp_replace(replace(comment_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lowered,
           regexp_replace(comment_text, '[\x{10000}-\x{10FFFF}]', '..', 'g') AS code_units
    FROM texts
), signals AS (
    SELECT comment_text, lowered,
           len([word FOR word IN keywords IF contains(lowered, word)])::INT AS keyword_hits,
           length(code_units)::INT AS text_length,
           len(regexp_extract_all(code_units, '[\p{Lu}\x{2160}-\x{216F}\x{24B6}-\x{24CF}]'))::INT AS capitals,
           len(regexp_extract_all(comment_text, '!'))::INT AS exclamations
    FROM prepared
)
SELECT *, capitals / nullif(text_length, 0) * 0.2::DOUBLE AS for_capitals,
       exclamations / nullif(text_length, 0) * 0.1::DOUBLE AS for_exclamations,
       if(keyword_hits > 0, 0.3::DOUBLE + keyword_hits * 0.1::DOUBLE, 0)
           + for_capitals + for_exclamations AS base_score,
       if(base_score > 1, 1, base_score) AS toxicity_score,
       coalesce(base_score > 0.5, false) AS toxic
FROM signals
