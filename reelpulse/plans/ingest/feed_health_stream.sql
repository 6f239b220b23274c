-- uses: checked_messages
SELECT feed, date_trunc('hour', publish_time) AS hour_start,
       count(*) AS deliveries,
       count(*) - count(DISTINCT message_id) AS redeliveries,
       count(*) FILTER (NOT accepted) AS rejected,
       rejected / deliveries AS reject_rate,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
FROM checked_messages
GROUP BY feed, hour_start
