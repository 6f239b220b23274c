-- uses: scored_comments
WITH graces AS (
    SELECT unnest([0, 10, 120, 600, 3600, 86400]) AS grace_seconds
), verdicts AS (
    SELECT grace_seconds, count(*) FILTER (late) AS late_comments,
           count(*) FILTER (toxic) / count(*) > 0.3::DOUBLE AS in_full,
           count(*) FILTER (toxic AND NOT late) / greatest(count(*) FILTER (NOT late), 1) > 0.3::DOUBLE AS in_time
    FROM (SELECT *, overdue_ms >= grace_seconds * 1000 AS late FROM scored_comments, graces)
    GROUP BY grace_seconds, post_id, bucket_start_ms
)
SELECT grace_seconds, coalesce(sum(late_comments), 0)::BIGINT AS late_comments,
       count(*) FILTER (late_comments > 0) AS groups_touched,
       count(*) FILTER (in_full AND NOT in_time) AS flags_missed,
       count(*) FILTER (in_time AND NOT in_full) AS flags_spurious
FROM graces
LEFT JOIN verdicts USING (grace_seconds)
GROUP BY grace_seconds
