-- arg_max passes over null values.
SELECT
    event_id,
    arg_max(event_name, recency) AS event_name,
    arg_max(time, recency) AS time,
    arg_max(event_url, recency) AS event_url,
    arg_max(group_id, recency) AS group_id,
    arg_max(venue_id, recency) AS venue_id,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM topic_messages
WHERE event_id IS NOT NULL
GROUP BY event_id
