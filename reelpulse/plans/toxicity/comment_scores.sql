-- uses: scored_comments
SELECT event_id, post_id, keyword_hits, text_length, capitals, exclamations, toxicity_score, toxic
FROM scored_comments
