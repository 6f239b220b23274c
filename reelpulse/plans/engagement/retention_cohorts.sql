-- uses: archived_interactions
WITH active AS (
    SELECT DISTINCT actor_id, publish_time::DATE AS day, min(day) OVER (PARTITION BY actor_id) AS cohort_date
    FROM archived_interactions
)
SELECT cohort_date, (day - cohort_date)::INT AS day_offset, count(*) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM active
JOIN (SELECT cohort_date, count(DISTINCT actor_id) AS cohort_size FROM active GROUP BY ALL) USING (cohort_date)
GROUP BY cohort_date, day, cohort_size
