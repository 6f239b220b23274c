-- uses: scored_comments
WITH lexicon AS (
    SELECT coalesce(list_sort(list(DISTINCT lower(trim(term, ' ')))), []) AS terms
    FROM moderation_terms
    WHERE trim(term, ' ') <> ''
), matched AS (
    SELECT *, [term FOR term IN terms IF contains(lowered, term)] AS matched_terms,
           if(len(matched_terms) > 0, 0.3::DOUBLE + len(matched_terms) * 0.1::DOUBLE, 0)
               + for_capitals + for_exclamations AS score
    FROM (SELECT *, (SELECT terms FROM lexicon) AS terms FROM scored_comments)
)
SELECT event_id, matched_terms, if(score > 1, 1, score) AS lexicon_score,
       coalesce(score > 0.5, false) AS lexicon_toxic, toxic AS keyword_toxic
FROM matched
