-- uses: archived_interactions
SELECT * EXCLUDE (publish_time, quality), publish_time::DATE AS publish_date
FROM archived_interactions
