-- uses: scored_comments
WITH struck AS (
    SELECT user_id, min(publish_time) AS struck_at FROM scored_comments WHERE toxic GROUP BY user_id, event_id
)
SELECT DISTINCT user_id, struck_at AS alert_time, count(*) OVER last_day AS strikes,
       min(struck_at) OVER last_day AS first_strike
FROM struck
WINDOW last_day AS (PARTITION BY user_id ORDER BY epoch_us(struck_at) RANGE 86399999999 PRECEDING)
QUALIFY strikes >= 3
