-- uses: archived_interactions
SELECT * EXCLUDE (quality) FROM archived_interactions WHERE quality
