-- The topics that each group has ever listed.
SELECT DISTINCT group_id, entry.urlkey
FROM (SELECT group_id, unnest(group_topics) AS entry FROM rsvp_details)
WHERE group_id IS NOT NULL AND entry.urlkey IS NOT NULL
