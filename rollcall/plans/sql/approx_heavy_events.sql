SELECT event_id, count(*) AS approx_messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM topic_messages
WHERE event_id IS NOT NULL
GROUP BY event_id
QUALIFY 500 * approx_messages >= total_messages
