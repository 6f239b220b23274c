-- uses: keyword_list, scored_comments
SELECT keyword, count(lowered) AS hit_comments,
       count(*) FILTER (list_contains(regexp_extract_all(lowered, '[\pL\p{Nd}]+'), keyword)) AS whole_word_comments,
       count(*) FILTER (toxic) AS toxic_comments,
       count(*) FILTER (
           toxic AND if(keyword_hits > 1, 0.3::DOUBLE + (keyword_hits - 1) * 0.1::DOUBLE, 0)
                     + for_capitals + for_exclamations <= 0.5
       ) AS decisive_comments
FROM (SELECT unnest(keywords) AS keyword FROM keyword_list)
LEFT JOIN scored_comments ON contains(lowered, keyword)
GROUP BY keyword
