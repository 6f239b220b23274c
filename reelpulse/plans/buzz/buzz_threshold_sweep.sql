-- uses: archived_interactions, stored_edges
WITH cuts AS (
    SELECT unnest([0, 1000, 2000, 5000, 10000]) AS watch_cut_ms
), totals AS (
    SELECT watch_cut_ms AS cut, friend_id, reel_id, count(*) AS n, count(DISTINCT actor_id) AS actors
    FROM archived_interactions
    JOIN stored_edges USING (actor_id)
    JOIN cuts ON event_type = 'comment' OR (event_type = 'like' AND watch_time_ms > watch_cut_ms)
    GROUP BY ALL
)
SELECT watch_cut_ms, min_count, count(n) AS pairs, coalesce(sum(n - min_count + 1), 0)::BIGINT AS notifications,
       count(DISTINCT friend_id) AS viewers, count(*) FILTER (actors < min_count) AS inflated_pairs
FROM (SELECT watch_cut_ms, unnest([2, 3, 5, 10]) AS min_count FROM cuts)
LEFT JOIN totals ON cut = watch_cut_ms AND n >= min_count
GROUP BY watch_cut_ms, min_count
