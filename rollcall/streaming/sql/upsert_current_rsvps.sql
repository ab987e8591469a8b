SELECT rsvp_id, mtime, member_id, event_id, group_id, response, guests, partition, "offset"
FROM topic_messages
WHERE rsvp_id IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY rsvp_id)
