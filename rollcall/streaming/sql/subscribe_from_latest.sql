WITH starts AS (
    SELECT partition, min("offset") AS first_offset
    FROM topic_messages
    WHERE timestamp >= (SELECT min(timestamp) + INTERVAL 24 HOUR FROM topic_messages)
    GROUP BY partition
)
SELECT partition, "offset", timestamp, rsvp_id, response
FROM topic_messages JOIN starts USING (partition)
WHERE "offset" >= first_offset
