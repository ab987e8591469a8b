SELECT rsvp_id, mtime, line_id, received_at, response, count(*) OVER same_message AS copies
FROM feed_messages ANTI JOIN topic_messages USING (rsvp_id, mtime)
WHERE valid AND rsvp_id IS NOT NULL AND mtime IS NOT NULL
WINDOW same_message AS (PARTITION BY rsvp_id, mtime)
QUALIFY line_id = min(line_id) OVER same_message
