SELECT line_id, 'rsvps' AS topic, false AS has_key, line_text AS message
FROM checked_lines
WHERE valid
