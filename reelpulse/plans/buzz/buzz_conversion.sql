-- uses: first_alert_outcomes
SELECT reel_id, count(*) AS alerted, count(*) FILTER (already_seen) AS already_seen,
       count(*) FILTER (responded) AS converted,
       converted / nullif(count(*) FILTER (NOT already_seen), 0) AS conversion_rate
FROM first_alert_outcomes
GROUP BY reel_id
