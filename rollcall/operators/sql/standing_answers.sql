-- Each member's latest message for each event.
SELECT *
FROM topic_messages
WHERE member_id IS NOT NULL AND event_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY member_id, event_id)
