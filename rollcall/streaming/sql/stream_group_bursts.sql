WITH hourly AS (
    SELECT group_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS messages
    FROM topic_messages
    WHERE group_id IS NOT NULL
    GROUP BY ALL
)
SELECT busy.group_id, busy.hour_start, busy.messages, coalesce(sum(earlier.messages), 0)::BIGINT AS previous_messages
FROM hourly busy
LEFT JOIN hourly earlier
    ON earlier.group_id = busy.group_id
    AND earlier.hour_start BETWEEN busy.hour_start - INTERVAL 24 HOUR AND busy.hour_start - INTERVAL 1 HOUR
WHERE busy.messages >= 10
GROUP BY busy.group_id, busy.hour_start, busy.messages
HAVING 24 * busy.messages > 5 * previous_messages
